-- Ten most changed keys per dataset, ties to the smaller key.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, ingested_at, row_key, upper(trim(op)) AS op
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
), k AS (
  SELECT database_name, row_key, count(*) AS changes, count(*) FILTER (WHERE op = 'D') AS deletes
  FROM vc GROUP BY database_name, row_key
), t AS (
  SELECT database_name, count(*) AS total FROM vc GROUP BY database_name
)
SELECT database_name, CAST(row_number() OVER (PARTITION BY database_name ORDER BY changes DESC, row_key) AS INTEGER) AS rank,
       row_key, changes, deletes, changes / total AS share
FROM k JOIN t USING (database_name) QUALIFY rank <= 10
