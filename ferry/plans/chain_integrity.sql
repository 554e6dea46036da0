-- Gaps, overlaps and unknown kinds in each dataset's backup chain.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, ingested_at
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (SELECT DISTINCT database_name, lsn FROM acc),
chain AS (
  SELECT lower(database_name) AS database_name, backup_set_id, kind, first_lsn, last_lsn,
         lag(last_lsn) OVER (PARTITION BY lower(database_name) ORDER BY backup_set_id) AS prev_last
  FROM backup_sets WHERE last_lsn IS NOT NULL
), p AS (
  SELECT *, 'gap' AS problem FROM chain WHERE first_lsn IS NOT NULL AND prev_last IS NOT NULL AND first_lsn > prev_last + 1
  UNION ALL
  SELECT *, 'overlap' FROM chain WHERE first_lsn IS NOT NULL AND prev_last IS NOT NULL AND first_lsn <= prev_last
  UNION ALL
  SELECT *, 'kind' FROM chain WHERE first_lsn IS NOT NULL AND kind IS DISTINCT FROM 'trn'
)
SELECT p.database_name, p.backup_set_id, p.kind, p.problem,
       (SELECT count(*) FROM vc WHERE vc.database_name = p.database_name
          AND vc.lsn BETWEEN p.first_lsn AND p.last_lsn) AS lost_changes
FROM p
