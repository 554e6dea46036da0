-- Stored change rows that occur two or more times with all columns equal.
SELECT database_name, lsn, ingested_at, copies
FROM (SELECT *, count(*) AS copies FROM change_log GROUP BY ALL)
WHERE copies > 1
