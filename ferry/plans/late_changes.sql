-- Valid changes ingested after the backup start of the log enclosing their lsn.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
), seg AS (
  SELECT lower(database_name) AS database_name, backup_set_id, backup_start, first_lsn, last_lsn
  FROM backup_sets WHERE kind = 'trn'
)
SELECT vc.database_name, vc.lsn, seg.backup_set_id, vc.commit_time, vc.ingested_at, seg.backup_start,
       (epoch_us(vc.ingested_at) - epoch_us(seg.backup_start)) / 60000000.0 AS minutes_late
FROM vc JOIN seg ON vc.database_name = seg.database_name AND vc.lsn BETWEEN seg.first_lsn AND seg.last_lsn
WHERE vc.ingested_at > seg.backup_start
