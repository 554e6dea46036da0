-- For each replica and plan, the registry's logs between its start and its target that it lacks.
WITH logs AS (
  SELECT DISTINCT lower(database_name) AS db, backup_set_id AS id FROM backup_sets WHERE lower(trim(kind)) <> 'bak'
), starts AS (
  SELECT lower(database_name) AS db, max(backup_set_id) AS start_id FROM backup_sets
  WHERE kind = 'bak' AND last_lsn IS NOT NULL GROUP BY ALL
), reps AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv FROM secondaries
), recorded AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id FROM backup_history
), restored AS (
  SELECT DISTINCT lower(database_name) AS db, lower(server_instance) AS srv, backup_set_id AS id FROM restore_history
), begins AS (
  SELECT reps.*, 'reseed' AS plan, start_id FROM reps LEFT JOIN starts USING (db)
  UNION ALL
  SELECT reps.*, 'catch_up', coalesce(
    (SELECT max(r.id) FROM restored r WHERE r.db = reps.db AND r.srv = reps.srv
      AND EXISTS (SELECT 1 FROM logs WHERE logs.db = r.db AND logs.id = r.id)), start_id)
  FROM reps LEFT JOIN starts USING (db)
), planned AS (
  SELECT begins.*, id FROM begins JOIN recorded USING (db, srv)
  WHERE id > coalesce(start_id, -1) AND (plan = 'reseed' OR NOT EXISTS (
    SELECT 1 FROM restored r WHERE r.db = begins.db AND r.srv = begins.srv AND r.id = recorded.id))
), plans AS (
  SELECT db, srv, plan, start_id, max(id) AS target_id, count(*) AS planned_logs FROM planned GROUP BY ALL
), gaps AS (
  SELECT p.db, p.srv, p.plan, logs.id FROM plans p JOIN logs USING (db)
  WHERE logs.id > coalesce(p.start_id, -1) AND logs.id < p.target_id
    AND NOT EXISTS (SELECT 1 FROM planned q WHERE q.db = p.db AND q.srv = p.srv AND q.plan = p.plan AND q.id = logs.id)
)
SELECT db AS database_name, srv AS server_instance, plan, start_id, target_id, planned_logs,
       count(gaps.id) AS missing_logs, min(gaps.id) AS first_missing_id, count(gaps.id) = 0 AS accepted
FROM plans LEFT JOIN gaps USING (db, srv, plan) GROUP BY ALL
