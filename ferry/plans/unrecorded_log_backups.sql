-- Registry log backups that a replica of the dataset never got a history row for.
WITH b AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance, backup_set_id
  FROM backup_history
), floor_id AS (SELECT database_name, min(backup_set_id) AS lo FROM b GROUP BY ALL),
logs AS (
  SELECT lower(s.database_name) AS database_name, s.backup_set_id, s.backup_start
  FROM backup_sets s JOIN floor_id f ON f.database_name = lower(s.database_name)
  WHERE s.kind = 'trn' AND s.backup_set_id > f.lo
), reps AS (SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM secondaries)
SELECT l.database_name, r.server_instance, l.backup_set_id, l.backup_start
FROM logs l JOIN reps r USING (database_name)
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.database_name = l.database_name
                  AND b.server_instance = r.server_instance AND b.backup_set_id = l.backup_set_id)
