-- Last valid change per key within each trn segment.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at, row_key,
         upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
), snap AS (
  SELECT lower(database_name) AS database_name, row_key, value, props, as_of_lsn, taken_at FROM snapshots
), pos0 AS (
  SELECT database_name, max(as_of_lsn) AS as_of_lsn, max(taken_at) AS taken_at FROM snap GROUP BY ALL
), applied AS (
  SELECT vc.* FROM vc LEFT JOIN pos0 USING (database_name) WHERE pos0.as_of_lsn IS NULL OR vc.lsn > pos0.as_of_lsn
), seg AS (
  SELECT lower(database_name) AS database_name, backup_set_id, first_lsn, last_lsn FROM backup_sets WHERE kind = 'trn'
)
SELECT seg.database_name, seg.backup_set_id, vc.row_key, vc.lsn, vc.op, vc.value, vc.props
FROM vc JOIN seg ON vc.database_name = seg.database_name AND vc.lsn BETWEEN seg.first_lsn AND seg.last_lsn
QUALIFY row_number() OVER (PARTITION BY seg.database_name, seg.backup_set_id, vc.row_key ORDER BY vc.lsn DESC) = 1
