-- The standby each of the next six cycles picks, walking replica names cyclically from the next choice.
WITH r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         bool_or(is_current_standby) AS cur
  FROM secondaries GROUP BY ALL
), g AS (
  SELECT database_name, count(*) FILTER (WHERE cur) AS current_count,
         min(server_instance) AS smallest, max(server_instance) FILTER (WHERE cur) AS cur_name
  FROM r GROUP BY ALL
), ns AS (
  SELECT g.database_name,
         CASE WHEN current_count = 0 THEN smallest
              WHEN current_count = 1 THEN coalesce(
                (SELECT min(r.server_instance) FROM r
                 WHERE r.database_name = g.database_name AND NOT r.cur AND r.server_instance > g.cur_name), smallest)
         END AS chosen
  FROM g
), idx AS (
  SELECT database_name, server_instance,
         row_number() OVER (PARTITION BY database_name ORDER BY server_instance) - 1 AS i,
         count(*) OVER (PARTITION BY database_name) AS n
  FROM r
), start AS (
  SELECT idx.database_name, idx.i, idx.n FROM ns JOIN idx ON idx.database_name = ns.database_name AND idx.server_instance = ns.chosen
)
SELECT s.database_name, CAST(t.cycle AS INTEGER) AS cycle, o.server_instance AS chosen
FROM start s CROSS JOIN range(1, 7) t(cycle)
JOIN idx o ON o.database_name = s.database_name AND o.i = (s.i + t.cycle - 1) % s.n
