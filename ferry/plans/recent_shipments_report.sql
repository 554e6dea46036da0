-- The ten most recent restored log backups, matched on dataset, replica and id.
WITH b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, min(backup_time) AS backup_time
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, max(restore_time) AS restore_time
  FROM restore_history GROUP BY ALL
), ranked AS (
  SELECT row_number() OVER (ORDER BY backup_time DESC, backup_set_id DESC,
                            restore_time DESC NULLS LAST, server_instance) AS k, *
  FROM b JOIN r USING (database_name, server_instance, backup_set_id)
)
SELECT CAST(k AS INTEGER) AS rank, backup_set_id, database_name,
       strftime(backup_time, '%Y-%m-%d %H:%M:%S') AS backup_time,
       strftime(restore_time, '%Y-%m-%d %H:%M:%S') AS restore_time
FROM ranked WHERE k <= 10
