WITH arrivals AS (
  SELECT site, detector, interval_start, received_at, upper(trim(region)) AS region_key,
         date_trunc('hour', interval_start) AS window_start, greatest(coalesce(volume, 0), 0) AS volume
  FROM detector_stream
  WHERE received_at <= interval_start + INTERVAL 135 MINUTE
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start, received_at ORDER BY message_id DESC) = 1),
-- the time during which each message was its slot's current one
held AS (
  SELECT *, lead(received_at) OVER (PARTITION BY site, detector, interval_start ORDER BY received_at) AS until
  FROM arrivals),
moments AS (
  SELECT region_key, window_start, window_start + INTERVAL 65 MINUTE AS t FROM held
  UNION SELECT region_key, window_start, received_at FROM held WHERE received_at > window_start + INTERVAL 65 MINUTE
  UNION SELECT region_key, window_start, until FROM held WHERE until > window_start + INTERVAL 65 MINUTE),
sums AS (
  SELECT m.region_key, m.window_start, m.t, coalesce(sum(h.volume), 0) AS v, count(h.volume) AS n
  FROM moments m LEFT JOIN held h
    ON h.region_key IS NOT DISTINCT FROM m.region_key AND h.window_start = m.window_start
   AND h.received_at <= m.t AND (h.until IS NULL OR h.until > m.t)
  GROUP BY ALL),
changes AS (
  SELECT *, v - lag(v) OVER (PARTITION BY region_key, window_start ORDER BY t) AS change FROM sums)
SELECT region_key, window_start, CAST(arg_min(v, t) AS BIGINT) AS closing_volume, CAST(arg_max(v, t) AS BIGINT) AS final_volume,
       count(*) FILTER (change <> 0) AS revisions, CAST(coalesce(sum(abs(change)), 0) AS BIGINT) AS total_change
FROM changes GROUP BY region_key, window_start HAVING max(n) > 0
