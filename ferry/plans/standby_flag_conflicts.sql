-- Datasets whose number of current replicas is not one.
WITH r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         bool_or(is_current_standby) AS cur
  FROM secondaries GROUP BY ALL
)
SELECT database_name, CAST(count(*) FILTER (WHERE cur) AS INTEGER) AS current_count,
       list(server_instance ORDER BY server_instance) AS replicas,
       coalesce(list(server_instance ORDER BY server_instance) FILTER (WHERE cur), []) AS current
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE cur) <> 1
