-- Each replica's rows compared key by key with the dataset's current rows.
WITH acc AS (
  SELECT lower(database_name) AS database_name, lsn, commit_time, ingested_at, row_key,
         upper(trim(op)) AS op, value, props
  FROM change_log
  WHERE lsn IS NOT NULL AND row_key IS NOT NULL AND upper(trim(op)) IN ('U', 'D')
    AND lower(database_name) IN (SELECT lower(database_name) FROM datasets)
), vc AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY database_name, lsn ORDER BY ingested_at DESC) = 1
), snap AS (
  SELECT lower(database_name) AS database_name, row_key, value, props, as_of_lsn, taken_at FROM snapshots
), pos0 AS (
  SELECT database_name, max(as_of_lsn) AS as_of_lsn, max(taken_at) AS taken_at FROM snap GROUP BY ALL
), applied AS (
  SELECT vc.* FROM vc LEFT JOIN pos0 USING (database_name) WHERE pos0.as_of_lsn IS NULL OR vc.lsn > pos0.as_of_lsn
), reps AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM secondaries
), rpos AS (
  SELECT reps.*, (SELECT max(b.last_lsn) FROM restore_history r JOIN backup_sets b
                  ON b.backup_set_id = r.backup_set_id AND lower(b.database_name) = lower(r.database_name)
                  WHERE lower(r.database_name) = reps.database_name AND lower(r.server_instance) = reps.server_instance)
         AS position
  FROM reps
), rlast AS (
  SELECT rpos.server_instance, a.* FROM rpos JOIN applied a USING (database_name) WHERE a.lsn <= rpos.position
  QUALIFY row_number() OVER (PARTITION BY a.database_name, rpos.server_instance, a.row_key ORDER BY a.lsn DESC) = 1
), rrows AS (
  SELECT rpos.database_name, rpos.server_instance, snap.row_key, snap.value, snap.props
  FROM rpos JOIN snap USING (database_name)
  WHERE NOT EXISTS (SELECT 1 FROM rlast l WHERE l.database_name = rpos.database_name
                    AND l.server_instance = rpos.server_instance AND l.row_key = snap.row_key)
  UNION ALL
  SELECT database_name, server_instance, row_key, value, props FROM rlast WHERE op = 'U'
), last AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY database_name, row_key ORDER BY lsn DESC) = 1
), cur AS (
  SELECT database_name, row_key, value, props, as_of_lsn AS lsn FROM snap
  WHERE database_name IN (SELECT lower(database_name) FROM datasets)
    AND NOT EXISTS (SELECT 1 FROM last WHERE last.database_name = snap.database_name AND last.row_key = snap.row_key)
  UNION ALL
  SELECT database_name, row_key, value, props, lsn FROM last WHERE op = 'U'
), curr AS (
  SELECT rpos.server_instance, cur.* FROM rpos JOIN cur USING (database_name)
), cmp AS (
  SELECT coalesce(c.database_name, r.database_name) AS database_name,
         coalesce(c.server_instance, r.server_instance) AS server_instance,
         c.row_key IS NOT NULL AND r.row_key IS NULL AS missing,
         c.row_key IS NULL AND r.row_key IS NOT NULL AS extra,
         c.row_key IS NOT NULL AND r.row_key IS NOT NULL
           AND (c.value IS DISTINCT FROM r.value OR c.props IS DISTINCT FROM r.props) AS changed
  FROM curr c FULL JOIN rrows r USING (database_name, server_instance, row_key)
), g AS (
  SELECT database_name, server_instance, count(*) FILTER (WHERE missing) AS missing_keys,
         count(*) FILTER (WHERE extra) AS extra_keys, count(*) FILTER (WHERE changed) AS changed_keys
  FROM cmp GROUP BY ALL
)
SELECT rpos.database_name, rpos.server_instance, coalesce(missing_keys, 0) AS missing_keys,
       coalesce(extra_keys, 0) AS extra_keys, coalesce(changed_keys, 0) AS changed_keys,
       coalesce(missing_keys, 0) = 0 AND coalesce(extra_keys, 0) = 0 AND coalesce(changed_keys, 0) = 0 AS in_sync
FROM rpos LEFT JOIN g USING (database_name, server_instance)
