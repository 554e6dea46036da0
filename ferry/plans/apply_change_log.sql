-- Current contents: each dataset's snapshot rolled forward with its valid changes above the snapshot position.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at, row_key,
         upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
), snap AS (
  SELECT lower(database_name) AS database_name, row_key, value, props, as_of_lsn
  FROM snapshots WHERE lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), pos AS (
  SELECT lower(database_name) AS database_name, max(as_of_lsn) AS as_of_lsn FROM snapshots GROUP BY ALL
), last AS (
  SELECT vc.* FROM vc LEFT JOIN pos USING (database_name)
  WHERE pos.as_of_lsn IS NULL OR vc.lsn > pos.as_of_lsn
  QUALIFY row_number() OVER (PARTITION BY vc.database_name, vc.row_key ORDER BY vc.lsn DESC) = 1
)
SELECT database_name, row_key, value, props, as_of_lsn AS lsn FROM snap ANTI JOIN last USING (database_name, row_key)
UNION ALL
SELECT database_name, row_key, value, props, lsn FROM last WHERE op = 'U'
