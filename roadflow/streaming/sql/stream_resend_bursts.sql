WITH m AS (SELECT DISTINCT message_id, received_at, site, detector FROM detector_stream),
r AS (SELECT * FROM m QUALIFY received_at > min(received_at) OVER (PARTITION BY message_id)),
s AS (SELECT *, CASE WHEN received_at < lag(received_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM r
      WINDOW w AS (PARTITION BY site ORDER BY received_at, message_id)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY site ORDER BY received_at, message_id) AS burst FROM s)
SELECT site, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS resends, count(DISTINCT detector) AS detectors
FROM b GROUP BY site, burst
