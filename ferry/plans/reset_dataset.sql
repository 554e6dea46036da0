-- Remaining stored history and current replicas per dataset after resetting core_ledger.
WITH bh AS (
  SELECT lower(database_name) AS d FROM backup_history WHERE lower(database_name) <> 'core_ledger'
), rh AS (
  SELECT lower(database_name) AS d FROM restore_history WHERE lower(database_name) <> 'core_ledger'
), sec AS (
  SELECT lower(database_name) AS d, lower(server_instance) AS s,
         bool_or(is_current_standby AND lower(database_name) <> 'core_ledger') AS cur
  FROM secondaries GROUP BY ALL
), names AS (SELECT d FROM bh UNION SELECT d FROM rh UNION SELECT d FROM sec)
SELECT names.d AS database_name,
       (SELECT count(*) FROM bh WHERE bh.d = names.d) AS backup_rows,
       (SELECT count(*) FROM rh WHERE rh.d = names.d) AS restore_rows,
       CAST((SELECT count(*) FROM sec WHERE sec.d = names.d AND cur) AS INTEGER) AS current_replicas
FROM names
