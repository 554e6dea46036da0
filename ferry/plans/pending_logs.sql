-- Backup history rows without a restore row for the same dataset, replica and id.
SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
       backup_set_id, min(backup_time) AS backup_time, min(location) AS location
FROM backup_history b
WHERE NOT EXISTS (
  SELECT 1 FROM restore_history r
  WHERE lower(r.database_name) = lower(b.database_name)
    AND lower(r.server_instance) = lower(b.server_instance)
    AND r.backup_set_id = b.backup_set_id)
GROUP BY ALL
