WITH daily AS (
  SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", CAST(sum(Volume) AS BIGINT) AS daily_volume FROM fact GROUP BY ALL)
SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", daily_volume, site_volume,
       CASE WHEN site_volume <> 0 THEN CAST(daily_volume AS DOUBLE) / site_volume END AS share
FROM (SELECT *, CAST(sum(daily_volume) OVER (PARTITION BY NB_SCATS_SITE, "Date") AS BIGINT) AS site_volume FROM daily)
