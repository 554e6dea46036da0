-- Recorded logs whose replica took longer than 30 minutes for each replica of the dataset, or still waits.
WITH reps AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv FROM secondaries
), turns AS (
  SELECT db, count(*) * 1800 AS turn FROM reps GROUP BY ALL
), recorded AS (
  SELECT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id, min(backup_time) AS backed
  FROM backup_history GROUP BY ALL
), restored AS (
  SELECT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id, max(restore_time) AS done, true AS is_done
  FROM restore_history GROUP BY ALL
), waits AS (
  SELECT db, srv, id, backed, done,
         epoch_us(CASE WHEN is_done THEN done ELSE TIMESTAMP '2026-03-12' END) - epoch_us(backed) - turn * 1000000 AS over_us
  FROM recorded JOIN reps USING (db, srv) JOIN turns USING (db) LEFT JOIN restored USING (db, srv, id)
)
SELECT db AS database_name, srv AS server_instance, id AS backup_set_id, backed AS backup_time, done AS restore_time,
       over_us // 60000000 AS overdue_minutes
FROM waits WHERE over_us > 0
