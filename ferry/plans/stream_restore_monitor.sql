-- Per replica: distinct restored ids, the greatest, the latest known time and ids of unknown time.
WITH r AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, restore_time
  FROM restore_history
)
SELECT database_name, server_instance, count(DISTINCT backup_set_id) AS restores,
       max(backup_set_id) AS last_backup_set_id, max(restore_time) AS last_restore_time,
       count(DISTINCT backup_set_id) FILTER (WHERE restore_time IS NULL) AS unknown_times
FROM r GROUP BY ALL
