-- Rows of the single current replica of each dataset at its restored position.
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
), reps AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM secondaries
), rpos AS (
  SELECT reps.*, (SELECT max(b.last_lsn) FROM restore_history r JOIN backup_sets b
                  ON b.backup_set_id = r.backup_set_id AND lower(b.database_name) = lower(r.database_name)
                  WHERE lower(r.database_name) = reps.database_name AND lower(r.server_instance) = reps.server_instance)
         AS position
  FROM reps
), rlast AS (
  SELECT rpos.server_instance, a.* FROM rpos JOIN applied a USING (database_name) WHERE a.lsn <= rpos.position
  QUALIFY row_number() OVER (PARTITION BY a.database_name, rpos.server_instance, a.row_key ORDER BY a.lsn DESC) = 1
), rrows AS (
  SELECT rpos.database_name, rpos.server_instance, snap.row_key, snap.value, snap.props
  FROM rpos JOIN snap USING (database_name)
  WHERE NOT EXISTS (SELECT 1 FROM rlast l WHERE l.database_name = rpos.database_name
                    AND l.server_instance = rpos.server_instance AND l.row_key = snap.row_key)
  UNION ALL
  SELECT database_name, server_instance, row_key, value, props FROM rlast WHERE op = 'U'
), cur_rep AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance
  FROM secondaries GROUP BY ALL HAVING bool_or(is_current_standby)
), one AS (
  SELECT database_name, min(server_instance) AS server_instance FROM cur_rep GROUP BY ALL HAVING count(*) = 1
)
SELECT database_name, server_instance, row_key, value, props
FROM rrows SEMI JOIN one USING (database_name, server_instance)
