-- Round-robin choice of the next standby replica per dataset.
WITH r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         bool_or(is_current_standby) AS cur
  FROM secondaries GROUP BY ALL
), g AS (
  SELECT database_name, CAST(count(*) FILTER (WHERE cur) AS INTEGER) AS current_count,
         min(server_instance) AS smallest, max(server_instance) FILTER (WHERE cur) AS cur_name
  FROM r GROUP BY ALL
)
SELECT g.database_name,
       CASE WHEN current_count = 1 THEN cur_name END AS current,
       CASE WHEN current_count = 0 THEN smallest
            WHEN current_count = 1 THEN coalesce(
              (SELECT min(r.server_instance) FROM r
               WHERE r.database_name = g.database_name AND NOT r.cur AND r.server_instance > g.cur_name), smallest)
       END AS chosen,
       current_count
FROM g
