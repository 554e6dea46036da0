-- Replicas that lack a log newer than one they know, with their dataset's contents at its last log.
WITH logs AS (
  SELECT DISTINCT lower(database_name) AS db, backup_set_id AS id, last_lsn FROM backup_sets WHERE lower(trim(kind)) <> 'bak'
), restored AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id FROM restore_history
), recorded AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id FROM backup_history
), known AS (
  SELECT * FROM restored UNION SELECT * FROM recorded
), reps AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv FROM secondaries
), lost AS (
  SELECT reps.db, reps.srv, count(DISTINCT logs.id) AS missing_logs, min(logs.id) AS first_missing_id
  FROM reps JOIN logs USING (db)
  WHERE logs.id NOT IN (SELECT id FROM known k WHERE k.db = reps.db AND k.srv = reps.srv)
    AND EXISTS (SELECT 1 FROM known k WHERE k.db = reps.db AND k.srv = reps.srv AND k.id < logs.id)
  GROUP BY ALL
), skipped AS (
  SELECT db, srv, count(*) AS skipped_logs FROM (SELECT * FROM recorded EXCEPT SELECT * FROM restored) GROUP BY ALL
), ends AS (
  SELECT db, max(last_lsn) AS position FROM logs GROUP BY ALL
), acc AS (
  SELECT lower(database_name) AS db, lsn, ingested_at, row_key, upper(trim(op)) AS op, value
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), valid AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY db, lsn ORDER BY ingested_at DESC) = 1
), snap AS (
  SELECT DISTINCT lower(database_name) AS db, row_key, as_of_lsn AS lsn, 'U' AS op, value FROM snapshots
), steps AS (
  SELECT * FROM snap
  UNION ALL
  SELECT db, row_key, lsn, op, value FROM valid JOIN ends USING (db)
  WHERE lsn <= position AND lsn > coalesce((SELECT max(s.lsn) FROM snap s WHERE s.db = valid.db), -1)
), latest AS (
  SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY db, row_key ORDER BY lsn DESC) = 1
), held AS (
  SELECT db, count(*) AS live_rows, sum(value) AS value_sum FROM latest WHERE op = 'U' GROUP BY ALL
)
SELECT db AS database_name, srv AS server_instance, missing_logs, first_missing_id, coalesce(skipped_logs, 0) AS skipped_logs,
       position AS as_of_lsn, coalesce(live_rows, 0) AS live_rows, value_sum
FROM lost LEFT JOIN skipped USING (db, srv) LEFT JOIN ends USING (db) LEFT JOIN held USING (db)
