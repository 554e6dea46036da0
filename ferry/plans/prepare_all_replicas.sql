-- Pending logs of every replica; the next standby's first, then by id and replica.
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
), p AS (
  SELECT b.d AS database_name, b.s AS server_instance, b.id AS backup_set_id, ns.chosen
  FROM b ANTI JOIN rr USING (d, s, id)
  SEMI JOIN reps ON reps.database_name = b.d AND reps.server_instance = b.s
  LEFT JOIN ns ON ns.database_name = b.d
), q AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY database_name, server_instance ORDER BY backup_set_id DESC) AS INTEGER) AS rn,
         CAST(row_number() OVER (PARTITION BY database_name
              ORDER BY CASE WHEN server_instance = chosen THEN 1 ELSE 2 END, backup_set_id, server_instance) AS INTEGER)
           AS position
  FROM p
)
SELECT database_name, server_instance, backup_set_id, rn,
       CASE WHEN rn = 1 THEN 'STANDBY' ELSE 'NORECOVERY' END AS restore_mode, position
FROM q
