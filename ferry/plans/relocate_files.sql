-- Seeding destination of each data and log file on each replica, with collisions.
WITH f AS (
  SELECT DISTINCT lower(database_name) AS database_name, name AS file_name, type
  FROM data_files WHERE type IN (0, 1)
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         min(data_folder) AS data_folder, min(log_folder) AS log_folder
  FROM secondaries GROUP BY ALL
), j AS (
  SELECT f.database_name, r.server_instance, f.file_name, f.type,
         CASE WHEN f.type = 0 THEN r.data_folder || f.database_name || '.mdf'
              ELSE r.log_folder || f.database_name || '.ldf' END AS destination
  FROM f JOIN r USING (database_name)
)
SELECT *, count(*) OVER (PARTITION BY database_name, server_instance, destination) > 1 AS collides FROM j
