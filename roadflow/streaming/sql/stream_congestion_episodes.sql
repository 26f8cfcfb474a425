WITH cur AS (
  SELECT * FROM detector_stream
  WHERE received_at <= interval_start + INTERVAL 135 MINUTE
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1),
c AS (SELECT *, interval_start - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY site, detector ORDER BY interval_start) AS run FROM cur WHERE volume > 50)
SELECT site, detector, min(interval_start) AS episode_start, max(interval_start) + INTERVAL 15 MINUTE AS episode_end,
       count(*) AS slots, max(volume) AS peak_volume,
       (SELECT max(received_at) FROM detector_stream) > max(interval_start) + INTERVAL 150 MINUTE AS closed
FROM c GROUP BY site, detector, run
