SELECT source_file, folder, "Date", row_count, kept
FROM load_plan
WHERE accepted
