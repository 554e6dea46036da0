-- Current contents per registered dataset, positioned at its greatest applied lsn.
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
), last AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY database_name, row_key ORDER BY lsn DESC) = 1
), cur AS (
  SELECT database_name, row_key, value, props, as_of_lsn AS lsn FROM snap
  WHERE database_name IN (SELECT lower(database_name) FROM datasets)
    AND NOT EXISTS (SELECT 1 FROM last WHERE last.database_name = snap.database_name AND last.row_key = snap.row_key)
  UNION ALL
  SELECT database_name, row_key, value, props, lsn FROM last WHERE op = 'U'
), names AS (SELECT DISTINCT lower(database_name) AS database_name FROM datasets)
SELECT n.database_name,
       coalesce((SELECT max(lsn) FROM applied a WHERE a.database_name = n.database_name), pos0.as_of_lsn) AS as_of_lsn,
       count(cur.row_key) AS row_count, sum(cur.value) AS value_sum
FROM names n LEFT JOIN pos0 USING (database_name) LEFT JOIN cur USING (database_name)
GROUP BY n.database_name, pos0.as_of_lsn
