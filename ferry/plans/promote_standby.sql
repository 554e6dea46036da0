-- Flag moves to the next standby where it has a pending log; other datasets keep their flags.
WITH reps AS (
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
), pend AS (
  SELECT DISTINCT d, s FROM b ANTI JOIN rr USING (d, s, id)
), promo AS (
  SELECT ns.database_name, ns.chosen FROM ns JOIN pend ON pend.d = ns.database_name AND pend.s = ns.chosen
)
SELECT reps.database_name, reps.server_instance, reps.cur AS was_current,
       CASE WHEN promo.chosen IS NOT NULL THEN reps.server_instance = promo.chosen ELSE reps.cur END AS is_current
FROM reps LEFT JOIN promo USING (database_name)
