-- The replica that reaches furthest with the pending logs before the first one it lacks.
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
), logs AS (
  SELECT DISTINCT lower(database_name) AS db, backup_set_id AS id, last_lsn FROM backup_sets WHERE lower(trim(kind)) <> 'bak'
), positions AS (
  SELECT lower(database_name) AS db, backup_set_id AS id, last_lsn FROM backup_sets
), restored AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id FROM restore_history
), begins AS (
  SELECT reps.*, coalesce(
    (SELECT max(r.id) FROM restored r JOIN logs USING (db, id) WHERE r.db = reps.db AND r.srv = reps.srv),
    (SELECT max(backup_set_id) FROM backup_sets WHERE lower(database_name) = reps.db AND kind = 'bak' AND last_lsn IS NOT NULL), -1) AS begin
  FROM reps
), pending AS (
  SELECT DISTINCT begins.*, backup_set_id AS id FROM begins JOIN backup_history h
    ON lower(h.database_name) = begins.db AND lower(h.server_instance) = begins.srv AND backup_set_id > begin
  WHERE NOT EXISTS (SELECT 1 FROM restored r WHERE r.db = begins.db AND r.srv = begins.srv AND r.id = backup_set_id)
), usable AS (
  SELECT * FROM pending p WHERE NOT EXISTS (
    SELECT 1 FROM logs l WHERE l.db = p.db AND l.id > p.begin AND l.id < p.id
      AND NOT EXISTS (SELECT 1 FROM pending q WHERE q.db = p.db AND q.srv = p.srv AND q.id = l.id))
), reached AS (
  SELECT reps.*, (SELECT max(last_lsn) FROM positions p WHERE p.db = reps.db AND (
                    EXISTS (SELECT 1 FROM restored r WHERE r.db = reps.db AND r.srv = reps.srv AND r.id = p.id)
                    OR EXISTS (SELECT 1 FROM usable u WHERE u.db = reps.db AND u.srv = reps.srv AND u.id = p.id))) AS lsn,
         (SELECT count(*) FROM usable u WHERE u.db = reps.db AND u.srv = reps.srv) AS applied
  FROM reps WHERE db IN (SELECT lower(database_name) FROM datasets)
), best AS (
  SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY db ORDER BY lsn DESC NULLS LAST, applied, srv) = 1
), last AS (
  SELECT v.* FROM valid v JOIN best USING (db) LEFT JOIN start USING (db) WHERE v.lsn <= best.lsn AND v.lsn > coalesce(as_of, -1)
  QUALIFY row_number() OVER (PARTITION BY v.db, row_key ORDER BY v.lsn DESC) = 1
), held AS (
  SELECT db, value FROM snap s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.db = s.db AND l.row_key = s.row_key)
  UNION ALL SELECT db, value FROM last WHERE op = 'U'
)
SELECT db AS database_name, srv AS new_source, best.lsn AS reached_lsn, applied AS applied_logs,
       (SELECT count(*) FROM held WHERE held.db = best.db) AS live_rows,
       (SELECT sum(value) FROM held WHERE held.db = best.db) AS value_sum,
       (SELECT count(*) FROM valid v WHERE v.db = best.db AND v.lsn > coalesce(best.lsn, as_of, -1)) AS lost_changes
FROM best LEFT JOIN start USING (db)
