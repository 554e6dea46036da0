-- Restores of logs that backup history does not record for that replica.
WITH r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, max(restore_time) AS restore_time
  FROM restore_history GROUP BY ALL
), b AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance, backup_set_id
  FROM backup_history
)
SELECT r.database_name, r.server_instance, r.backup_set_id, r.restore_time,
       s.kind AS registry_kind, s.name AS registry_name
FROM r ANTI JOIN b USING (database_name, server_instance, backup_set_id)
LEFT JOIN backup_sets s ON s.backup_set_id = r.backup_set_id
