WITH daily AS (
  SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", CAST(sum(Volume) AS BIGINT) AS daily_volume FROM fact GROUP BY ALL),
t AS (SELECT *, CASE WHEN isodow("Date") <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type
      FROM daily WHERE daily_volume IS NOT NULL),
s AS (SELECT *, avg(daily_volume) OVER g AS mean_volume, stddev_pop(daily_volume) OVER g AS std_volume,
             count(*) OVER g AS n
      FROM t WINDOW g AS (PARTITION BY NB_SCATS_SITE, NB_DETECTOR, day_type)),
z AS (SELECT *, CASE WHEN std_volume > 0 AND n >= 5 THEN (daily_volume - mean_volume) / std_volume END AS z FROM s)
SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", day_type, daily_volume, mean_volume, std_volume, z
FROM z WHERE abs(z) > 3
