-- Change records whose trimmed, lower-cased dataset name the catalog does not have.
SELECT lower(trim(database_name)) AS database_name, count(*) AS records,
       min(commit_time) AS first_commit, max(commit_time) AS last_commit
FROM change_log
WHERE lower(trim(database_name)) NOT IN (SELECT lower(database_name) FROM datasets)
GROUP BY 1
