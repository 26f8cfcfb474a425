WITH cur AS (
  SELECT * FROM detector_stream
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1),
n AS (SELECT site, detector, interval_start, count(DISTINCT message_id) AS messages FROM detector_stream GROUP BY ALL)
SELECT c.site, c.detector, c.interval_start, c.message_id, c.received_at, c.volume AS raw_volume,
       CASE WHEN c.volume < 0 THEN 0 ELSE c.volume END AS volume, n.messages
FROM cur c JOIN n USING (site, detector, interval_start)
