-- Catalog plus every trimmed, lower-cased change-log dataset it lacks, at frequency 15.
SELECT lower(database_name) AS database_name, log_backup_frequency_minutes FROM datasets
UNION ALL
SELECT DISTINCT lower(trim(database_name)), CAST(15 AS SMALLINT) FROM change_log
WHERE lower(trim(database_name)) NOT IN (SELECT lower(database_name) FROM datasets)
