-- Replicas and distinct mirror folders of each dataset as sorted delimited text.
SELECT lower(database_name) AS database_name,
       string_agg(DISTINCT lower(server_instance), ', ' ORDER BY lower(server_instance)) AS replicas,
       string_agg(DISTINCT common_folder, chr(10) ORDER BY common_folder) AS folders,
       CAST(count(DISTINCT lower(server_instance)) AS INTEGER) AS replica_count,
       CAST(count(DISTINCT common_folder) AS INTEGER) AS folder_count
FROM secondaries GROUP BY ALL
