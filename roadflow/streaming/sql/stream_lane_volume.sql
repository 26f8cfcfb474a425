WITH cur AS (
  SELECT * FROM detector_stream
  WHERE received_at <= interval_start + INTERVAL 135 MINUTE
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1),
e AS (SELECT c.interval_start, c.volume,
             (SELECT max({'at': r.updated_at, 'id': r.register_id, 'lane': r.lane_type}) FROM detector_register r
              WHERE r.site = c.site AND r.detector = c.detector AND r.updated_at <= c.interval_start) AS r
      FROM cur c)
SELECT lower(regexp_replace(trim(r.lane), '\s+', ' ', 'g')) AS lane_key, date_trunc('hour', interval_start) AS window_start,
       sum(greatest(volume, 0))::BIGINT AS volume, count(*) AS slots
FROM e GROUP BY ALL
