WITH cur AS (
  SELECT * FROM detector_stream
  WHERE received_at <= interval_start + INTERVAL 135 MINUTE
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1)
SELECT upper(trim(region)) AS region_key, date_trunc('hour', interval_start) AS window_start,
       CAST(sum(CASE WHEN volume < 0 THEN 0 ELSE volume END) AS BIGINT) AS volume, count(*) AS slots
FROM cur GROUP BY ALL
