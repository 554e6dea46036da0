-- New core_ledger replicas on servers whose name ends in \stby, ignoring case.
SELECT DISTINCT 'core_ledger' AS database_name, lower(name) AS server_instance,
       'E:\logship\' AS common_folder, 'E:\logship\' AS data_folder, 'E:\logship\' AS log_folder,
       'E:\logship\' AS standby_location, false AS is_current_standby
FROM servers
WHERE lower(name) LIKE '%\stby'
  AND lower(name) NOT IN (SELECT lower(server_instance) FROM secondaries WHERE lower(database_name) = 'core_ledger')
