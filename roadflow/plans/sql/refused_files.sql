SELECT source_file, max(arrived_at) AS arrived_at, max(file_rows) AS row_count, max(bad_rows) AS bad_rows
FROM load_plan
WHERE bad_rows > 0
GROUP BY source_file
