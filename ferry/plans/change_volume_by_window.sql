-- Valid changes per dataset and half-open 30-minute commit window.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at, row_key, upper(trim(op)) AS op
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
)
SELECT database_name,
       date_trunc('hour', commit_time) + CASE WHEN minute(commit_time) >= 30 THEN INTERVAL 30 MINUTE ELSE INTERVAL 0 MINUTE END
         AS window_start,
       count(*) FILTER (WHERE op = 'U') AS upserts,
       count(*) FILTER (WHERE op = 'D') AS deletes,
       count(DISTINCT row_key) AS keys
FROM vc GROUP BY 1, 2
