-- Restores per replica grouped into sessions split by gaps of more than ten minutes.
WITH r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, max(restore_time) AS restore_time
  FROM restore_history GROUP BY ALL HAVING max(restore_time) IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(restore_time) OVER w IS NULL
                   OR restore_time > lag(restore_time) OVER w + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS fresh
  FROM r WINDOW w AS (PARTITION BY database_name, server_instance ORDER BY restore_time, backup_set_id)
), n AS (
  SELECT *, sum(fresh) OVER (PARTITION BY database_name, server_instance ORDER BY restore_time, backup_set_id
                             ROWS UNBOUNDED PRECEDING) AS sid
  FROM s
)
SELECT database_name, server_instance, min(restore_time) AS session_start, max(restore_time) AS session_end,
       count(*) AS logs, min(backup_set_id) AS first_backup_set_id, max(backup_set_id) AS last_backup_set_id
FROM n GROUP BY database_name, server_instance, sid
