-- Rows naming a dataset missing from datasets, or a replica missing from secondaries.
WITH d AS (SELECT DISTINCT lower(database_name) AS database_name FROM datasets),
s AS (SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM secondaries),
sec AS (SELECT lower(database_name) AS database_name FROM secondaries),
bh AS (SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM backup_history),
rh AS (SELECT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM restore_history)
SELECT 'secondaries' AS table_name, 'dataset' AS rule, database_name, CAST(NULL AS VARCHAR) AS server_instance, count(*) AS rows
FROM sec WHERE database_name NOT IN (SELECT database_name FROM d) GROUP BY ALL
UNION ALL
SELECT 'backup_history', 'dataset', database_name, server_instance, count(*)
FROM bh WHERE database_name NOT IN (SELECT database_name FROM d) GROUP BY ALL
UNION ALL
SELECT 'restore_history', 'dataset', database_name, server_instance, count(*)
FROM rh WHERE database_name NOT IN (SELECT database_name FROM d) GROUP BY ALL
UNION ALL
SELECT 'backup_history', 'replica', database_name, server_instance, count(*)
FROM bh ANTI JOIN s USING (database_name, server_instance) GROUP BY ALL
UNION ALL
SELECT 'restore_history', 'replica', database_name, server_instance, count(*)
FROM rh ANTI JOIN s USING (database_name, server_instance) GROUP BY ALL
