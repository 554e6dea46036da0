-- Distinct destinations of each dataset's latest trn backup, one per shared folder.
WITH b AS (
  SELECT lower(database_name) AS database_name, backup_set_id, kind, backup_start FROM backup_sets WHERE kind = 'trn'
  QUALIFY row_number() OVER (PARTITION BY lower(database_name) ORDER BY backup_set_id DESC) = 1
), s AS (
  SELECT DISTINCT lower(database_name) AS database_name, lower(server_instance) AS server_instance, common_folder
  FROM secondaries
)
SELECT b.database_name, b.backup_set_id,
       s.common_folder || b.database_name || '_' || strftime(b.backup_start, '%Y%m%d')
         || lpad(CAST(CAST(floor((epoch_us(b.backup_start) - epoch_us(date_trunc('day', b.backup_start))) / 1000000.0) AS BIGINT) AS VARCHAR), 6, '0')
         || '.' || b.kind AS destination,
       CAST(count(DISTINCT s.server_instance) AS INTEGER) AS replicas
FROM b JOIN s USING (database_name) GROUP BY ALL
