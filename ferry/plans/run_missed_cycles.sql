-- Four cycles from 22:30 on: what each ships, and the state its replica then holds, from the change log itself.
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
), reps AS (
  SELECT lower(database_name) AS db, lower(server_instance) AS srv, bool_or(is_current_standby) AS current
  FROM secondaries GROUP BY ALL
), turns AS (
  SELECT *, row_number() OVER (PARTITION BY db ORDER BY srv) - 1 AS n, count(*) OVER (PARTITION BY db) AS replicas,
         count(*) FILTER (current) OVER (PARTITION BY db) AS flags
  FROM reps
), firsts AS (
  SELECT db, replicas, flags, coalesce(max(n) FILTER (current) + 1, 0) AS first FROM turns GROUP BY ALL
), cycles AS (
  SELECT db, i, TIMESTAMP '2026-03-11 22:00' + i * INTERVAL 30 MINUTE AS t, flags, replicas,
         CASE WHEN flags < 2 THEN (first + i - 1) % replicas END AS n
  FROM firsts, range(1, 5) r(i) WHERE db IN (SELECT lower(database_name) FROM datasets)
), marks AS (
  SELECT lower(database_name) AS db, max(last_lsn) AS mark FROM backup_sets GROUP BY ALL
), pending AS (
  SELECT lower(database_name) AS db, lower(server_instance) AS srv, count(DISTINCT backup_set_id) AS pending
  FROM backup_history h WHERE NOT EXISTS (
    SELECT 1 FROM restore_history r WHERE lower(r.database_name) = lower(h.database_name)
      AND lower(r.server_instance) = lower(h.server_instance) AND r.backup_set_id = h.backup_set_id)
  GROUP BY ALL
), last AS (
  SELECT c.i, v.* FROM cycles c JOIN valid v USING (db) LEFT JOIN marks USING (db) LEFT JOIN start USING (db)
  WHERE (v.lsn <= mark OR commit_time <= t) AND v.lsn > coalesce(as_of, -1)
  QUALIFY row_number() OVER (PARTITION BY c.i, v.db, row_key ORDER BY v.lsn DESC) = 1
), live AS (
  SELECT i, db, sum(n) AS live_rows FROM (
    SELECT i, db, count(*) AS n FROM last WHERE op = 'U' GROUP BY ALL
    UNION ALL
    SELECT i, c.db, count(*) FROM cycles c JOIN snap s USING (db)
    WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.i = c.i AND l.db = s.db AND l.row_key = s.row_key) GROUP BY ALL)
  GROUP BY ALL
)
SELECT c.db AS database_name, t AS cycle_time,
       (SELECT count(*) FROM valid v LEFT JOIN marks m USING (db) WHERE v.db = c.db AND v.lsn > coalesce(mark, -1) AND commit_time <= t
        AND (c.i = 1 OR commit_time > t - INTERVAL 30 MINUTE)) AS change_count,
       srv AS chosen,
       CASE WHEN srv IS NULL THEN 0 WHEN c.i > c.replicas THEN c.replicas ELSE coalesce(pending, 0) + c.i END AS restored_count,
       CASE WHEN srv IS NOT NULL THEN coalesce(live_rows, 0) END AS live_rows
FROM cycles c LEFT JOIN turns USING (db, n) LEFT JOIN pending USING (db, srv) LEFT JOIN live ON live.db = c.db AND live.i = c.i
