-- Every replica rebuilt twice: from all changes up to its position, and from the logs that end there or before.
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
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv FROM secondaries
), pos AS (
  SELECT reps.*, (SELECT max(b.last_lsn) FROM restore_history r JOIN backup_sets b USING (backup_set_id)
                  WHERE lower(r.database_name) = reps.db AND lower(b.database_name) = reps.db
                    AND lower(r.server_instance) = reps.srv) AS position
  FROM reps
), segs AS (
  SELECT lower(database_name) AS db, backup_set_id, first_lsn, last_lsn FROM backup_sets
  WHERE kind = 'trn' AND first_lsn IS NOT NULL AND last_lsn IS NOT NULL
), due AS (
  SELECT pos.srv, v.*, EXISTS (SELECT 1 FROM segs s WHERE s.db = v.db AND s.last_lsn <= pos.position
                               AND v.lsn BETWEEN s.first_lsn AND s.last_lsn) AS filed
  FROM pos JOIN valid v USING (db) LEFT JOIN start USING (db) WHERE v.lsn <= pos.position AND v.lsn > coalesce(as_of, -1)
), filed AS (SELECT * FROM due WHERE filed), held_last AS (
  SELECT srv, c.* FROM due c
  QUALIFY row_number() OVER (PARTITION BY db, srv, row_key ORDER BY lsn DESC, ingested_at DESC) = 1
), held AS (
  SELECT pos.db, pos.srv, s.row_key, s.value, s.props FROM pos JOIN snap s USING (db)
  WHERE NOT EXISTS (SELECT 1 FROM held_last l WHERE l.db = pos.db AND l.srv = pos.srv AND l.row_key = s.row_key)
  UNION ALL SELECT db, srv, row_key, value, props FROM held_last WHERE op = 'U'
), replayed_last AS (
  SELECT srv, c.* FROM filed c
  QUALIFY row_number() OVER (PARTITION BY db, srv, row_key ORDER BY lsn DESC, ingested_at DESC) = 1
), replayed AS (
  SELECT pos.db, pos.srv, s.row_key, s.value, s.props FROM pos JOIN snap s USING (db)
  WHERE NOT EXISTS (SELECT 1 FROM replayed_last l WHERE l.db = pos.db AND l.srv = pos.srv AND l.row_key = s.row_key)
  UNION ALL SELECT db, srv, row_key, value, props FROM replayed_last WHERE op = 'U'
), differing AS (
  SELECT coalesce(a.db, b.db) AS db, coalesce(a.srv, b.srv) AS srv, count(*) AS n
  FROM held a FULL JOIN replayed b ON a.db = b.db AND a.srv = b.srv AND a.row_key = b.row_key
  WHERE a.row_key IS NULL OR b.row_key IS NULL OR a.value IS DISTINCT FROM b.value OR a.props IS DISTINCT FROM b.props
  GROUP BY ALL
)
SELECT pos.db AS database_name, pos.srv AS server_instance, position,
       (SELECT count(*) FROM segs WHERE segs.db = pos.db AND last_lsn <= position) AS segments,
       (SELECT count(*) FROM replayed r WHERE r.db = pos.db AND r.srv = pos.srv) AS replayed_rows,
       coalesce(n, 0) AS differing_keys,
       (SELECT count(*) FROM due WHERE due.db = pos.db AND due.srv = pos.srv AND NOT filed) AS uncovered_changes,
       coalesce(n, 0) = 0 AS equivalent
FROM pos LEFT JOIN differing USING (db, srv)
