-- Log files stored per shared folder and copies saved by sharing it.
WITH b AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         backup_set_id, min(location) AS location
  FROM backup_history GROUP BY ALL
), r AS (
  SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance,
         min(common_folder) AS common_folder
  FROM secondaries GROUP BY ALL
), j AS (SELECT * FROM b JOIN r USING (database_name, server_instance))
SELECT common_folder, count(DISTINCT database_name) AS datasets,
       count(DISTINCT (database_name, server_instance)) AS replicas,
       count(*) AS history_rows, count(DISTINCT location) AS files,
       count(*) - count(DISTINCT location) AS saved
FROM j GROUP BY ALL
