WITH cur AS (
  SELECT * FROM detector_stream
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1),
s AS (SELECT site, detector, interval_start, CASE WHEN volume < 0 THEN 0 ELSE volume END AS stream_volume FROM cur),
days AS (SELECT DISTINCT site, detector, CAST(interval_start AS DATE) AS d FROM s),
slots AS (SELECT NB_SCATS_SITE AS site, NB_DETECTOR AS detector, "Date" AS d, unnest(range(96)) AS slot,
                 unnest(readings) AS v FROM loaded),
b AS (SELECT x.site, x.detector, CAST(x.d AS TIMESTAMP) + to_minutes(CAST(x.slot * 15 AS BIGINT)) AS interval_start,
             max(CASE WHEN x.v < 0 THEN 0 ELSE x.v END) AS batch_volume
      FROM slots x JOIN days y ON y.site = x.site AND y.detector = x.detector AND y.d = x.d
      GROUP BY ALL)
SELECT coalesce(s.site, b.site) AS site, coalesce(s.detector, b.detector) AS detector,
       coalesce(s.interval_start, b.interval_start) AS interval_start, s.stream_volume, b.batch_volume,
       CASE WHEN s.site IS NULL THEN 'batch_only' WHEN b.site IS NULL THEN 'stream_only' ELSE 'different' END AS status
FROM s FULL JOIN b ON s.site = b.site AND s.detector = b.detector AND s.interval_start = b.interval_start
WHERE s.site IS NULL OR b.site IS NULL OR s.stream_volume IS DISTINCT FROM b.batch_volume
