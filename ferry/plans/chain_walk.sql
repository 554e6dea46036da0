-- Walk each dataset's chain from its latest full backup through adjoining log backups.
WITH RECURSIVE b AS (
  SELECT lower(database_name) AS database_name, backup_set_id, kind, first_lsn, last_lsn FROM backup_sets
), start AS (
  SELECT database_name, max(backup_set_id) AS start_id FROM b
  WHERE kind = 'bak' AND last_lsn IS NOT NULL GROUP BY ALL
), walk(database_name, start_id, cur, last_lsn, links) AS (
  SELECT s.database_name, s.start_id, s.start_id, b.last_lsn, 0
  FROM start s JOIN b ON b.database_name = s.database_name AND b.backup_set_id = s.start_id
  UNION ALL
  SELECT w.database_name, w.start_id, n.backup_set_id, n.last_lsn, w.links + 1
  FROM walk w JOIN LATERAL (
    SELECT backup_set_id, last_lsn FROM b
    WHERE b.database_name = w.database_name AND b.kind = 'trn' AND b.first_lsn = w.last_lsn + 1
    ORDER BY backup_set_id LIMIT 1) n ON true
), ends AS (
  SELECT database_name, start_id, arg_max(cur, links) AS end_id, max(links) AS links,
         arg_max(struct_pack(l := last_lsn), links).l AS end_lsn
  FROM walk GROUP BY ALL
)
SELECT e.database_name, e.start_id, e.end_id, CAST(e.links AS INTEGER) AS links, e.end_lsn,
       EXISTS (SELECT 1 FROM b WHERE b.database_name = e.database_name AND b.kind = 'trn'
               AND b.backup_set_id > e.end_id) AS broken
FROM ends e
