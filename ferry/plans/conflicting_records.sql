-- Log positions with two or more distinct valid records; the latest delivery is kept.
WITH acc AS (
  SELECT DISTINCT lower(database_name) AS database_name, lsn, commit_time, ingested_at, row_key,
         upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), g AS (
  SELECT database_name, lsn, count(*) AS versions, min(ingested_at) AS first_ingested_at,
         max(ingested_at) AS last_ingested_at
  FROM acc GROUP BY ALL HAVING count(*) > 1
), k AS (
  SELECT database_name, lsn, value AS kept_value FROM acc
  QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
)
SELECT g.*, k.kept_value FROM g JOIN k USING (database_name, lsn)
