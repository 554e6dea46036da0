-- One cycle per registered dataset with replicas: new segment above the registry mark, restores on the next standby.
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
), g AS (
  SELECT database_name, count(*) FILTER (WHERE cur) AS current_count,
         min(server_instance) AS smallest, max(server_instance) FILTER (WHERE cur) AS cur_name
  FROM reps GROUP BY ALL
), ns AS (
  SELECT g.database_name,
         CASE WHEN current_count = 0 THEN smallest
              WHEN current_count = 1 THEN coalesce(
                (SELECT min(r.server_instance) FROM reps r
                 WHERE r.database_name = g.database_name AND NOT r.cur AND r.server_instance > g.cur_name), smallest)
         END AS chosen
  FROM g
), b AS (
  SELECT lower(database_name) AS d, lower(server_instance) AS s, backup_set_id AS id, min(backup_time) AS t
  FROM backup_history GROUP BY ALL
), rr AS (
  SELECT DISTINCT lower(database_name) AS d, lower(server_instance) AS s, backup_set_id AS id FROM restore_history
), names AS (
  SELECT DISTINCT database_name FROM reps WHERE database_name IN (SELECT lower(database_name) FROM datasets)
), hwm AS (
  SELECT lower(database_name) AS d, max(last_lsn) AS hwm FROM backup_sets GROUP BY ALL
), seg AS (
  SELECT vc.* FROM vc JOIN names USING (database_name) LEFT JOIN hwm ON hwm.d = vc.database_name
  WHERE hwm.hwm IS NULL OR vc.lsn > hwm.hwm
), stats AS (
  SELECT database_name, count(*) AS change_count, min(lsn) AS first_lsn, max(lsn) AS last_lsn FROM seg GROUP BY ALL
), pend AS (
  SELECT d, s, count(*) AS n FROM b ANTI JOIN rr USING (d, s, id) GROUP BY ALL
)
SELECT names.database_name, coalesce(stats.change_count, 0) AS change_count, stats.first_lsn, stats.last_lsn,
       ns.chosen, CASE WHEN ns.chosen IS NULL THEN 0 ELSE coalesce(pend.n, 0) + 1 END AS restored_count
FROM names LEFT JOIN stats USING (database_name) LEFT JOIN ns USING (database_name)
LEFT JOIN pend ON pend.d = names.database_name AND pend.s = ns.chosen
