-- Each dataset rebuilt at every day end from 2026-03-02 to 2026-03-11 separately.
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
), days AS (
  SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS day_end
  FROM range(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-12 00:00:00', INTERVAL 1 DAY) t(d)
), grid AS (
  SELECT n.database_name, days.day, days.day_end
  FROM (SELECT DISTINCT lower(database_name) AS database_name FROM datasets) n CROSS JOIN days
  LEFT JOIN pos0 USING (database_name)
  WHERE pos0.taken_at IS NULL OR days.day_end >= pos0.taken_at
), dlast AS (
  SELECT grid.day, a.* FROM grid JOIN applied a ON a.database_name = grid.database_name AND a.commit_time <= grid.day_end
  QUALIFY row_number() OVER (PARTITION BY a.database_name, grid.day, a.row_key ORDER BY a.lsn DESC) = 1
), drows AS (
  SELECT grid.database_name, grid.day, snap.row_key, snap.value FROM grid JOIN snap USING (database_name)
  WHERE NOT EXISTS (SELECT 1 FROM dlast l WHERE l.database_name = grid.database_name AND l.day = grid.day
                    AND l.row_key = snap.row_key)
  UNION ALL
  SELECT database_name, day, row_key, value FROM dlast WHERE op = 'U'
)
SELECT grid.database_name, grid.day, count(drows.row_key) AS live_rows, sum(drows.value) AS value_sum
FROM grid LEFT JOIN drows USING (database_name, day) GROUP BY ALL
