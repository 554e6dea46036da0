-- Commit-to-restore latency per replica through the log backup enclosing each change.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
), seg AS (
  SELECT lower(database_name) AS database_name, backup_set_id, first_lsn, last_lsn
  FROM backup_sets WHERE kind = 'trn'
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, max(restore_time) AS restore_time
  FROM restore_history GROUP BY ALL HAVING max(restore_time) IS NOT NULL
), j AS (
  SELECT r.database_name, r.server_instance,
         (epoch_us(r.restore_time) - epoch_us(vc.commit_time)) / 1000000.0 AS lat
  FROM vc JOIN seg ON vc.database_name = seg.database_name AND vc.lsn BETWEEN seg.first_lsn AND seg.last_lsn
  JOIN r ON r.database_name = seg.database_name AND r.backup_set_id = seg.backup_set_id
)
SELECT database_name, server_instance, count(*) AS changes, avg(lat) AS avg_latency_s, max(lat) AS max_latency_s,
       count(*) FILTER (WHERE lat > 3600) AS over_hour
FROM j GROUP BY ALL
