-- Rejected change records by first failing rule.
WITH c AS (
  SELECT lower(database_name) AS dataset,
         CASE WHEN lsn IS NULL THEN 'null_lsn'
              WHEN row_key IS NULL THEN 'null_key'
              WHEN op IS NULL OR upper(trim(op)) NOT IN ('U', 'D') THEN 'bad_op'
              WHEN lower(database_name) NOT IN (SELECT lower(database_name) FROM datasets) THEN 'unknown_dataset'
         END AS reason
  FROM change_log
)
SELECT reason, count(*) AS records, count(DISTINCT dataset) AS datasets FROM c WHERE reason IS NOT NULL GROUP BY reason
