-- Applied changes classified by whether the key was present just before each.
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
  SELECT database_name, row_key, as_of_lsn AS lsn, 'S' AS op, taken_at AS commit_time FROM snap
  WHERE database_name IN (SELECT lower(database_name) FROM datasets)
  UNION ALL
  SELECT database_name, row_key, lsn, op, commit_time FROM applied
), n AS (
  SELECT *, coalesce(lag(op) OVER (PARTITION BY database_name, row_key ORDER BY lsn) IN ('S', 'U'), false) AS present
  FROM seq
)
SELECT database_name, CAST(commit_time AS DATE) AS day,
       count(*) FILTER (WHERE op = 'U' AND NOT present) AS inserts,
       count(*) FILTER (WHERE op = 'U' AND present) AS updates,
       count(*) FILTER (WHERE op = 'D' AND present) AS deletes,
       count(*) FILTER (WHERE op = 'D' AND NOT present) AS noop_deletes
FROM n WHERE op IN ('U', 'D') GROUP BY ALL
