-- The clean change log: valid records, names folded, the latest delivery per dataset and lsn.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at, row_key,
         upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
)
SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
