WITH w AS (
  SELECT NM_REGION, CAST(yearweek("Date") // 100 AS INTEGER) AS iso_year, CAST(week("Date") AS INTEGER) AS iso_week,
         CAST(sum(Volume) AS BIGINT) AS weekly_volume, min(date_trunc('week', "Date")) AS ws
  FROM fact GROUP BY NM_REGION, iso_year, iso_week)
SELECT c.NM_REGION, c.iso_year, c.iso_week, c.weekly_volume, p.weekly_volume AS prev_volume,
       CASE WHEN p.weekly_volume <> 0 THEN CAST(c.weekly_volume - p.weekly_volume AS DOUBLE) / p.weekly_volume END AS change_ratio
FROM w c LEFT JOIN w p ON c.NM_REGION IS NOT DISTINCT FROM p.NM_REGION AND p.ws = c.ws - INTERVAL 7 DAY
