-- Loaded rows of the delivered count lines: files in order of arrival, a file with
-- any invalid day-first date refused whole, and each (feed folder, Date) taken from
-- the last accepted file that holds it.
raw AS (
  SELECT *,
         regexp_extract(source_file, '^(.*)/', 1) AS folder,
         CASE WHEN regexp_full_match(QT_INTERVAL_COUNT, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(QT_INTERVAL_COUNT, '%d/%m/%Y') AS DATE) END AS "Date"
  FROM detector_counts
),
file_dates AS (
  SELECT source_file, "Date", any_value(folder) AS folder, count(*) AS row_count,
         max(max(arrived_at)) OVER (PARTITION BY source_file) AS arrived_at,
         CAST(sum(count(*)) OVER (PARTITION BY source_file) AS BIGINT) AS file_rows,
         CAST(sum(CASE WHEN "Date" IS NULL THEN count(*) ELSE 0 END) OVER (PARTITION BY source_file) AS BIGINT) AS bad_rows
  FROM raw
  GROUP BY source_file, "Date"
),
load_plan AS (
  SELECT *, bad_rows = 0 AS accepted,
         bad_rows = 0 AND row_number() OVER (
           PARTITION BY folder, "Date", bad_rows = 0
           ORDER BY arrived_at DESC, source_file DESC) = 1 AS kept
  FROM file_dates
),
loaded AS (
  SELECT r.NB_SCATS_SITE, r.QT_INTERVAL_COUNT, r.NB_DETECTOR,
         list_value(*COLUMNS('^V[0-9][0-9]$')) AS readings,
         r.NM_REGION, r.CT_ALARM_24HOUR, r.source_file, r.arrived_at, r."Date"
  FROM raw r
  JOIN load_plan k ON k.kept AND k.source_file = r.source_file AND k."Date" = r."Date"
)
