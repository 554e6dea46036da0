-- Recorded log backups paired with their restore on the same replica.
WITH b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, min(backup_time) AS backup_time
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, max(restore_time) AS restore_time
  FROM restore_history GROUP BY ALL
)
SELECT database_name, server_instance, backup_set_id, backup_time, restore_time,
       CAST(trunc((epoch_us(restore_time) - epoch_us(backup_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM b JOIN r USING (database_name, server_instance, backup_set_id)
