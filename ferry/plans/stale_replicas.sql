-- Replicas whose newest restored log is more than 180 minutes old, or that never restored one.
WITH reps AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         bool_or(is_current_standby) AS is_current_standby
  FROM secondaries GROUP BY ALL
), b AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, backup_time
  FROM backup_history
), r AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance, backup_set_id
  FROM restore_history
), pend AS (
  SELECT database_name, server_instance, count(DISTINCT backup_set_id) AS pending_count
  FROM b ANTI JOIN r USING (database_name, server_instance, backup_set_id) GROUP BY ALL
), done AS (
  SELECT database_name, server_instance, arg_max(backup_time, backup_set_id) AS t
  FROM b SEMI JOIN r USING (database_name, server_instance, backup_set_id) GROUP BY ALL
), lag AS (
  SELECT database_name, server_instance, coalesce(pending_count, 0) AS pending_count, is_current_standby,
         CAST(floor((epoch_us(TIMESTAMP '2026-03-12 00:00:00') - epoch_us(t)) / 60000000.0) AS BIGINT) AS behind_minutes
  FROM reps LEFT JOIN pend USING (database_name, server_instance) LEFT JOIN done USING (database_name, server_instance)
)
SELECT database_name, server_instance, behind_minutes, pending_count, is_current_standby
FROM lag WHERE behind_minutes IS NULL OR behind_minutes > 180
