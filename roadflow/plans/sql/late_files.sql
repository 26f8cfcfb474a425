WITH per_file AS (
  SELECT source_file, any_value(folder) AS folder, min("Date") AS first_date, max("Date") AS last_date,
         max(arrived_at) AS arrived_at
  FROM load_plan GROUP BY source_file),
timed AS (
  SELECT *, date_diff('microsecond', CAST(last_date + 1 AS TIMESTAMP), arrived_at) / 3600000000.0 AS hours_late
  FROM per_file)
SELECT source_file, folder, first_date, last_date, arrived_at, CAST(hours_late AS DOUBLE) AS hours_late,
       coalesce(hours_late > 24, false) AS late, ends_with(source_file, '_r1.csv') AS redelivery
FROM timed
