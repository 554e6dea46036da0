-- Each replica seeded with its dataset's snapshot rows.
WITH reps AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance FROM secondaries
), s AS (
  SELECT lower(database_name) AS database_name, count(*) AS rows, sum(value) AS value_sum, max(as_of_lsn) AS as_of_lsn
  FROM snapshots GROUP BY ALL
)
SELECT reps.database_name, reps.server_instance, s.as_of_lsn, coalesce(s.rows, 0) AS rows, s.value_sum
FROM reps LEFT JOIN s USING (database_name)
