WITH t AS (
  SELECT NB_SCATS_SITE, "Date",
         CAST(sum(Volume) FILTER (WHERE Hour BETWEEN 28 AND 35) AS BIGINT) AS am_volume,
         CAST(sum(Volume) FILTER (WHERE Hour BETWEEN 64 AND 71) AS BIGINT) AS pm_volume
  FROM fact GROUP BY ALL)
SELECT *, CASE WHEN am_volume IS NULL OR pm_volume IS NULL THEN NULL WHEN am_volume > pm_volume THEN 'AM'
               WHEN am_volume < pm_volume THEN 'PM' ELSE 'EQUAL' END AS peak
FROM t
