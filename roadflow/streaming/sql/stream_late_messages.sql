SELECT message_id, site, detector, interval_start, volume, received_at,
       date_diff('microsecond', interval_start + INTERVAL 15 MINUTE, received_at) / 60000000.0 AS minutes_late
FROM detector_stream
WHERE received_at > interval_start + INTERVAL 135 MINUTE
