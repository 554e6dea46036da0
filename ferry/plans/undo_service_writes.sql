-- The contents after all valid changes, compared with those after all but the faulty service's.
WITH acc AS (
  SELECT lower(database_name) AS db, lsn, commit_time, ingested_at, row_key, upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), valid AS (
  SELECT *, coalesce(commit_time >= TIMESTAMP '2026-03-09' AND json_extract_string(props, '$.by') = 'svc_07', false) AS bad
  FROM acc QUALIFY row_number() OVER (PARTITION BY db, lsn ORDER BY ingested_at DESC) = 1
), snap AS (
  SELECT DISTINCT lower(database_name) AS db, row_key, as_of_lsn AS lsn, 'U' AS op, value, props FROM snapshots
  WHERE lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), start AS (
  SELECT lower(database_name) AS db, max(as_of_lsn) AS as_of FROM snapshots GROUP BY ALL
), steps AS (
  SELECT *, false AS bad FROM snap
  UNION ALL
  SELECT db, row_key, lsn, op, value, props, bad FROM valid LEFT JOIN start USING (db) WHERE lsn > coalesce(as_of, -1)
), current_rows AS (
  SELECT * FROM (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY db, row_key ORDER BY lsn DESC) = 1) WHERE op = 'U'
), wanted AS (
  SELECT * FROM (SELECT * FROM steps WHERE NOT bad QUALIFY row_number() OVER (PARTITION BY db, row_key ORDER BY lsn DESC) = 1) WHERE op = 'U'
), undone AS (
  SELECT db, row_key, max(lsn) AS undone_lsn FROM valid WHERE bad GROUP BY ALL
)
SELECT db AS database_name, row_key, CASE WHEN w.op IS NULL THEN 'D' ELSE 'U' END AS op, w.value, w.props, undone_lsn
FROM current_rows c FULL JOIN wanted w USING (db, row_key) LEFT JOIN undone USING (db, row_key)
WHERE c.op IS DISTINCT FROM w.op OR c.value IS DISTINCT FROM w.value OR c.props IS DISTINCT FROM w.props
