-- Pending logs, oldest pending backup and age of the newest restored log per replica.
WITH reps AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance
  FROM secondaries
), b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, min(backup_time) AS backup_time
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance, backup_set_id
  FROM restore_history
), pend AS (
  SELECT database_name, server_instance, count(*) AS pending_count, min(backup_time) AS oldest_pending
  FROM b ANTI JOIN r USING (database_name, server_instance, backup_set_id) GROUP BY ALL
), done AS (
  SELECT database_name, server_instance, max(backup_set_id) AS last_restored_id,
         arg_max(backup_time, backup_set_id) AS last_restored_backup_time
  FROM b SEMI JOIN r USING (database_name, server_instance, backup_set_id) GROUP BY ALL
)
SELECT database_name, server_instance, coalesce(pending_count, 0) AS pending_count, oldest_pending,
       last_restored_id, last_restored_backup_time,
       CAST(floor((epoch_us(TIMESTAMP '2026-03-12 00:00:00') - epoch_us(last_restored_backup_time)) / 60000000.0) AS BIGINT)
         AS behind_minutes
FROM reps LEFT JOIN pend USING (database_name, server_instance) LEFT JOIN done USING (database_name, server_instance)
