-- Versions from snapshot rows and valid upserts, each ended by the key's next change.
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
), seq AS (
  SELECT database_name, row_key, as_of_lsn AS lsn, 'S' AS op, value, props, taken_at AS t FROM snap
  WHERE database_name IN (SELECT lower(database_name) FROM datasets)
  UNION ALL
  SELECT database_name, row_key, lsn, op, value, props, commit_time FROM applied
), n AS (
  SELECT *, lead(lsn) OVER w AS next_lsn, lead(t) OVER w AS next_t FROM seq
  WINDOW w AS (PARTITION BY database_name, row_key ORDER BY lsn)
)
SELECT database_name, row_key, lsn AS valid_from_lsn, next_lsn AS valid_to_lsn, t AS valid_from, next_t AS valid_to,
       value, props, next_lsn IS NULL AS is_current
FROM n WHERE op IN ('S', 'U')
