-- The value of a change's key after it, minus the value before, by the service and source in its payload.
WITH acc AS (
  SELECT lower(database_name) AS db, lsn, commit_time, ingested_at, row_key, upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), valid AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY db, lsn ORDER BY ingested_at DESC) = 1
), snap AS (
  SELECT lower(database_name) AS db, row_key, value, props, as_of_lsn FROM snapshots
), start AS (
  SELECT db, max(as_of_lsn) AS as_of FROM snap GROUP BY ALL
), seq AS (
  SELECT db, row_key, as_of_lsn AS lsn, 'S' AS op, value, NULL AS props FROM snap
  WHERE db IN (SELECT lower(database_name) FROM datasets)
  UNION ALL
  SELECT db, row_key, lsn, op, value, props FROM valid LEFT JOIN start USING (db) WHERE lsn > coalesce(as_of, -1)
), moves AS (
  SELECT *, coalesce(CASE WHEN op <> 'D' THEN value END, 0) AS after,
         coalesce(lag(CASE WHEN op <> 'D' THEN value END) OVER (PARTITION BY db, row_key ORDER BY lsn), 0) AS before
  FROM seq
)
SELECT db AS database_name, json_extract_string(props, '$.by') AS service, json_extract_string(props, '$.src') AS source,
       count(*) AS changes, count(*) FILTER (op = 'D') AS deletes, count(DISTINCT row_key) AS keys,
       sum(greatest(after - before, 0)) AS increase, sum(greatest(before - after, 0)) AS decrease
FROM moves WHERE op <> 'S' GROUP BY ALL
