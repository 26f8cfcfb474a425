WITH d AS (SELECT site, detector, max(interval_start) AS last_interval, max(received_at) AS last_received
           FROM detector_stream GROUP BY ALL)
SELECT site, detector, last_interval, last_received FROM d
WHERE last_interval < (SELECT max(interval_start) FROM detector_stream) - INTERVAL 1 HOUR
