-- Profile of stored change records per trimmed, lower-cased dataset name.
WITH d AS (SELECT *, count(*) AS copies FROM change_log GROUP BY ALL)
SELECT lower(trim(database_name)) AS database_name,
       sum(copies) AS records,
       sum(copies - 1) AS repeated,
       coalesce(sum(copies) FILTER (WHERE op IS NULL OR upper(trim(op)) NOT IN ('U', 'D')), 0) AS invalid_op,
       coalesce(sum(copies) FILTER (WHERE row_key IS NULL), 0) AS null_key,
       coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_value,
       coalesce(sum(copies) FILTER (WHERE ingested_at > commit_time + INTERVAL 1 HOUR), 0) AS late,
       CAST(max(length(props)) AS INTEGER) AS max_props_chars,
       min(commit_time) AS first_commit,
       max(commit_time) AS last_commit
FROM d GROUP BY 1
