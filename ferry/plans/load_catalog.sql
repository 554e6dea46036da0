-- Replica overview with dataset frequency, flag and distinct history ids.
WITH reps AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         bool_or(is_current_standby) AS is_current_standby
  FROM secondaries GROUP BY ALL
), ds AS (
  SELECT lower(database_name) AS database_name, min(log_backup_frequency_minutes) AS log_backup_frequency_minutes
  FROM datasets GROUP BY ALL
), b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         count(DISTINCT backup_set_id) AS backup_rows
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         count(DISTINCT backup_set_id) AS restore_rows
  FROM restore_history GROUP BY ALL
)
SELECT database_name, server_instance, log_backup_frequency_minutes, is_current_standby,
       coalesce(backup_rows, 0) AS backup_rows, coalesce(restore_rows, 0) AS restore_rows
FROM reps LEFT JOIN ds USING (database_name) LEFT JOIN b USING (database_name, server_instance)
LEFT JOIN r USING (database_name, server_instance)
