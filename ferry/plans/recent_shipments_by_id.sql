-- The id-only report: every stored backup row paired with every stored
-- restore row of the same id, ten latest by backup time.
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY b.backup_time DESC, b.backup_set_id DESC,
                            r.restore_time DESC NULLS LAST, lower(r.server_instance),
                            lower(b.server_instance)) AS k,
         b.backup_set_id, lower(b.database_name) AS database_name, b.backup_time, r.restore_time
  FROM backup_history b JOIN restore_history r ON b.backup_set_id = r.backup_set_id
)
SELECT CAST(k AS INTEGER) AS rank, backup_set_id, database_name,
       strftime(backup_time, '%Y-%m-%d %H:%M:%S') AS backup_time,
       strftime(restore_time, '%Y-%m-%d %H:%M:%S') AS restore_time
FROM ranked WHERE k <= 10
