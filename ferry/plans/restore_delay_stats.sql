-- Restore delay statistics per replica over pairs matched on dataset, replica and id.
WITH b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, min(backup_time) AS backup_time
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, max(restore_time) AS restore_time
  FROM restore_history GROUP BY ALL
), p AS (
  SELECT database_name, server_instance, restore_time,
         (epoch_us(restore_time) - epoch_us(backup_time)) / 1000000.0 AS d
  FROM b JOIN r USING (database_name, server_instance, backup_set_id)
)
SELECT database_name, server_instance, count(d) AS pairs, min(d) AS min_delay_s, max(d) AS max_delay_s,
       avg(d) AS avg_delay_s, median(d) AS median_delay_s,
       count(*) FILTER (WHERE restore_time IS NULL) AS unknown_restores
FROM p GROUP BY ALL HAVING count(d) > 0
