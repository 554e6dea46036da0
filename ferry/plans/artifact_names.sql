-- File name and set label of each full and log backup.
SELECT backup_set_id, lower(database_name) AS database_name,
       lower(database_name) || '_' || strftime(backup_start, '%Y%m%d')
         || lpad(CAST(CAST(floor((epoch_us(backup_start) - epoch_us(date_trunc('day', backup_start))) / 1000000.0) AS BIGINT) AS VARCHAR), 6, '0')
         || '.' || kind AS file_name,
       lower(database_name) || CASE kind WHEN 'bak' THEN '_ShipFull' ELSE '_ShipLog' END AS set_label
FROM backup_sets WHERE kind IN ('bak', 'trn')
