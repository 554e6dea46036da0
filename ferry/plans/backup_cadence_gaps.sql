-- Consecutive log backups of a dataset started more than 45 minutes apart.
WITH b AS (
  SELECT lower(database_name) AS database_name, backup_set_id, backup_start,
         lag(backup_set_id) OVER w AS prev_backup_set_id, lag(backup_start) OVER w AS prev_start
  FROM backup_sets WHERE lower(trim(kind)) = 'trn'
  WINDOW w AS (PARTITION BY lower(database_name) ORDER BY backup_set_id)
), g AS (
  SELECT *, (epoch_us(backup_start) - epoch_us(prev_start)) / 60000000.0 AS gap_minutes FROM b
)
SELECT database_name, prev_backup_set_id, backup_set_id, prev_start, backup_start, gap_minutes,
       CAST(round(gap_minutes / 30) - 1 AS INTEGER) AS missed_cycles
FROM g WHERE prev_backup_set_id IS NOT NULL AND gap_minutes > 45
