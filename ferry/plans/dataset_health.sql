-- Health line per registered dataset.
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
), reps AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         bool_or(is_current_standby) AS cur
  FROM secondaries GROUP BY ALL
), rs AS (
  SELECT database_name, count(*) AS replicas,
         CASE WHEN count(*) FILTER (WHERE cur) = 1 THEN max(server_instance) FILTER (WHERE cur) END AS current_standby
  FROM reps GROUP BY ALL
), b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, min(backup_time) AS backup_time
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance, backup_set_id
  FROM restore_history
), pend AS (
  SELECT database_name, server_instance, count(*) AS pending_count
  FROM b ANTI JOIN r USING (database_name, server_instance, backup_set_id) GROUP BY ALL
), done AS (
  SELECT database_name, server_instance, arg_max(backup_time, backup_set_id) AS t
  FROM b SEMI JOIN r USING (database_name, server_instance, backup_set_id) GROUP BY ALL
), lag AS (
  SELECT reps.database_name, sum(coalesce(pending_count, 0)) AS pending_total,
         max(CAST(floor((epoch_us(TIMESTAMP '2026-03-12 00:00:00') - epoch_us(done.t)) / 60000000.0) AS BIGINT))
           AS max_behind_minutes
  FROM reps LEFT JOIN pend USING (database_name, server_instance) LEFT JOIN done USING (database_name, server_instance)
  GROUP BY ALL
), lastlog AS (
  SELECT lower(database_name) AS database_name, max(backup_start) AS last_log_backup FROM backup_sets
  WHERE kind = 'trn' GROUP BY ALL
), vol AS (SELECT database_name, count(*) AS valid_changes FROM vc GROUP BY ALL),
live AS (SELECT database_name, count(*) AS live_rows FROM cur GROUP BY ALL)
SELECT n.database_name, CAST(coalesce(rs.replicas, 0) AS INTEGER) AS replicas, rs.current_standby,
       lastlog.last_log_backup, coalesce(lag.pending_total, 0) AS pending_total, lag.max_behind_minutes,
       coalesce(vol.valid_changes, 0) AS valid_changes, coalesce(live.live_rows, 0) AS live_rows
FROM (SELECT DISTINCT lower(database_name) AS database_name FROM datasets) n
LEFT JOIN rs USING (database_name) LEFT JOIN lag USING (database_name) LEFT JOIN lastlog USING (database_name)
LEFT JOIN vol USING (database_name) LEFT JOIN live USING (database_name)
