SELECT QT_INTERVAL_COUNT AS raw_date, any_value("Date") AS parsed_date, any_value("Date") IS NOT NULL AS valid,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM raw
GROUP BY QT_INTERVAL_COUNT
