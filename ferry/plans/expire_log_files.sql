-- Files whose every history row is over seven days old and restored, or of a replica that is gone.
SELECT location, max(backup_set_id) AS backup_set_id,
       count(DISTINCT lower(database_name) || chr(0) || lower(server_instance)) AS replicas
FROM backup_history b GROUP BY location
HAVING bool_and(backup_time < TIMESTAMP '2026-03-05' AND (
  EXISTS (SELECT 1 FROM restore_history r WHERE lower(r.database_name) = lower(b.database_name)
          AND lower(r.server_instance) = lower(b.server_instance) AND r.backup_set_id = b.backup_set_id)
  OR NOT EXISTS (SELECT 1 FROM secondaries s WHERE lower(s.database_name) = lower(b.database_name)
                 AND lower(s.server_instance) = lower(b.server_instance))))
