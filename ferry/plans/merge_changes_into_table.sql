-- State before 2026-03-11 merged with the changes from then on; each key's action.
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
), blast AS (
  SELECT * FROM applied WHERE commit_time < TIMESTAMP '2026-03-11 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY database_name, row_key ORDER BY lsn DESC) = 1
), before AS (
  SELECT database_name, row_key, value, props, as_of_lsn AS lsn FROM snap
  WHERE database_name IN (SELECT lower(database_name) FROM datasets)
    AND NOT EXISTS (SELECT 1 FROM blast WHERE blast.database_name = snap.database_name AND blast.row_key = snap.row_key)
  UNION ALL
  SELECT database_name, row_key, value, props, lsn FROM blast WHERE op = 'U'
), batch AS (
  SELECT * FROM applied WHERE commit_time >= TIMESTAMP '2026-03-11 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY database_name, row_key ORDER BY lsn DESC) = 1
), j AS (
  SELECT coalesce(b.database_name, c.database_name) AS database_name, coalesce(b.row_key, c.row_key) AS row_key,
         b.row_key IS NOT NULL AS was,
         c.lsn IS NOT NULL AND (b.lsn IS NULL OR c.lsn > b.lsn) AS applied,
         b.value AS bv, b.props AS bp, c.op, c.value AS cv, c.props AS cp
  FROM before b FULL JOIN batch c USING (database_name, row_key)
), k AS (
  SELECT *, CASE WHEN applied THEN op = 'U' ELSE was END AS live FROM j
)
SELECT database_name, row_key,
       CASE WHEN NOT was THEN 'inserted' WHEN NOT live THEN 'deleted' WHEN applied THEN 'updated' ELSE 'unchanged' END
         AS action,
       CASE WHEN live THEN (CASE WHEN applied THEN cv ELSE bv END) END AS value,
       CASE WHEN live THEN (CASE WHEN applied THEN cp ELSE bp END) END AS props
FROM k WHERE was OR live
