-- Declared keys, required columns and maximum lengths of four control tables.
WITH checks AS (
  SELECT 'datasets' AS table_name, 'duplicate_key' AS "check", 'key' AS column_name, coalesce(sum(n), 0) AS rows
  FROM (SELECT count(*) AS n FROM datasets GROUP BY lower(database_name) HAVING count(*) > 1)
  UNION ALL SELECT 'datasets', 'null', 'database_name', count(*) FILTER (WHERE database_name IS NULL) FROM datasets
  UNION ALL SELECT 'datasets', 'too_long', 'database_name', count(*) FILTER (WHERE length(database_name) > 128) FROM datasets
  UNION ALL SELECT 'datasets', 'null', 'log_backup_frequency_minutes', count(*) FILTER (WHERE log_backup_frequency_minutes IS NULL) FROM datasets
  UNION ALL
  SELECT 'secondaries', 'duplicate_key', 'key', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM secondaries GROUP BY lower(database_name), lower(server_instance) HAVING count(*) > 1)
  UNION ALL SELECT 'secondaries', 'null', 'database_name', count(*) FILTER (WHERE database_name IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'null', 'server_instance', count(*) FILTER (WHERE server_instance IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'null', 'common_folder', count(*) FILTER (WHERE common_folder IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'null', 'data_folder', count(*) FILTER (WHERE data_folder IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'null', 'log_folder', count(*) FILTER (WHERE log_folder IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'null', 'standby_location', count(*) FILTER (WHERE standby_location IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'null', 'is_current_standby', count(*) FILTER (WHERE is_current_standby IS NULL) FROM secondaries
  UNION ALL SELECT 'secondaries', 'too_long', 'database_name', count(*) FILTER (WHERE length(database_name) > 128) FROM secondaries
  UNION ALL SELECT 'secondaries', 'too_long', 'server_instance', count(*) FILTER (WHERE length(server_instance) > 128) FROM secondaries
  UNION ALL SELECT 'secondaries', 'too_long', 'common_folder', count(*) FILTER (WHERE length(common_folder) > 512) FROM secondaries
  UNION ALL SELECT 'secondaries', 'too_long', 'data_folder', count(*) FILTER (WHERE length(data_folder) > 512) FROM secondaries
  UNION ALL SELECT 'secondaries', 'too_long', 'log_folder', count(*) FILTER (WHERE length(log_folder) > 512) FROM secondaries
  UNION ALL SELECT 'secondaries', 'too_long', 'standby_location', count(*) FILTER (WHERE length(standby_location) > 512) FROM secondaries
  UNION ALL
  SELECT 'backup_history', 'duplicate_key', 'key', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM backup_history
        GROUP BY lower(database_name), lower(server_instance), backup_set_id HAVING count(*) > 1)
  UNION ALL SELECT 'backup_history', 'null', 'database_name', count(*) FILTER (WHERE database_name IS NULL) FROM backup_history
  UNION ALL SELECT 'backup_history', 'null', 'server_instance', count(*) FILTER (WHERE server_instance IS NULL) FROM backup_history
  UNION ALL SELECT 'backup_history', 'null', 'backup_set_id', count(*) FILTER (WHERE backup_set_id IS NULL) FROM backup_history
  UNION ALL SELECT 'backup_history', 'null', 'location', count(*) FILTER (WHERE location IS NULL) FROM backup_history
  UNION ALL SELECT 'backup_history', 'null', 'backup_time', count(*) FILTER (WHERE backup_time IS NULL) FROM backup_history
  UNION ALL SELECT 'backup_history', 'too_long', 'database_name', count(*) FILTER (WHERE length(database_name) > 128) FROM backup_history
  UNION ALL SELECT 'backup_history', 'too_long', 'server_instance', count(*) FILTER (WHERE length(server_instance) > 128) FROM backup_history
  UNION ALL SELECT 'backup_history', 'too_long', 'location', count(*) FILTER (WHERE length(location) > 2000) FROM backup_history
  UNION ALL
  SELECT 'restore_history', 'duplicate_key', 'key', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM restore_history
        GROUP BY lower(database_name), lower(server_instance), backup_set_id HAVING count(*) > 1)
  UNION ALL SELECT 'restore_history', 'null', 'database_name', count(*) FILTER (WHERE database_name IS NULL) FROM restore_history
  UNION ALL SELECT 'restore_history', 'null', 'server_instance', count(*) FILTER (WHERE server_instance IS NULL) FROM restore_history
  UNION ALL SELECT 'restore_history', 'null', 'backup_set_id', count(*) FILTER (WHERE backup_set_id IS NULL) FROM restore_history
  UNION ALL SELECT 'restore_history', 'too_long', 'database_name', count(*) FILTER (WHERE length(database_name) > 128) FROM restore_history
  UNION ALL SELECT 'restore_history', 'too_long', 'server_instance', count(*) FILTER (WHERE length(server_instance) > 128) FROM restore_history
)
SELECT table_name, "check", column_name, CAST(rows AS BIGINT) AS rows FROM checks WHERE rows > 0
