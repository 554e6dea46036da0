-- Cutoff per dataset: old restored ids below the lowest pending id; rows at or below it.
WITH b AS (
  SELECT lower(database_name) AS d, lower(server_instance) AS s, backup_set_id AS id, min(backup_time) AS t
  FROM backup_history GROUP BY ALL
), rr AS (
  SELECT DISTINCT lower(database_name) AS d, lower(server_instance) AS s, backup_set_id AS id FROM restore_history
), restored AS (
  SELECT b.* FROM b SEMI JOIN rr USING (d, s, id)
), low AS (
  SELECT d, min(id) AS low FROM b ANTI JOIN rr USING (d, s, id) GROUP BY d
), cut AS (
  SELECT n.d, (SELECT max(x.id) FROM restored x LEFT JOIN low USING (d)
               WHERE x.d = n.d AND x.t < TIMESTAMP '2026-03-05 00:00:00' AND (low.low IS NULL OR x.id < low.low)) AS cutoff
  FROM (SELECT DISTINCT lower(database_name) AS d FROM backup_history) n
)
SELECT cut.d AS database_name, cutoff,
       (SELECT count(*) FROM backup_history h
        WHERE lower(h.database_name) = cut.d AND h.backup_set_id <= cutoff) AS backup_rows_removed,
       (SELECT count(*) FROM restore_history h
        WHERE lower(h.database_name) = cut.d AND h.backup_set_id <= cutoff) AS restore_rows_removed,
       (SELECT count(*) FROM backup_history h
        WHERE lower(h.database_name) = cut.d AND h.backup_set_id <= cutoff
          AND NOT EXISTS (SELECT 1 FROM rr WHERE rr.d = cut.d AND rr.s = lower(h.server_instance)
                          AND rr.id = h.backup_set_id)) AS pending_rows_removed
FROM cut
