WITH cur AS (
  SELECT * FROM detector_stream
  WHERE received_at <= interval_start + INTERVAL 135 MINUTE
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1),
v AS (SELECT site, detector, interval_start, CASE WHEN volume < 0 THEN 0 ELSE volume END AS volume FROM cur)
SELECT site, detector, interval_start, volume,
       CASE WHEN volume > 100 THEN 'High' WHEN volume > 75 THEN 'Medium' ELSE 'Low' END AS level
FROM v WHERE volume > 50
