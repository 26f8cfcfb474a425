WITH m AS (SELECT NM_REGION, CAST(year("Date") AS INTEGER) AS Year, CAST(month("Date") AS INTEGER) AS Month,
                  CAST(sum(Volume) AS BIGINT) AS Monthly_Volume FROM fact GROUP BY ALL)
SELECT c.NM_REGION, c.Year, c.Month, c.Monthly_Volume, p.Monthly_Volume AS prev_volume,
       c.Monthly_Volume - p.Monthly_Volume AS change,
       CASE WHEN p.Monthly_Volume <> 0 THEN CAST(c.Monthly_Volume - p.Monthly_Volume AS DOUBLE) / p.Monthly_Volume END AS change_ratio
FROM m c LEFT JOIN m p
  ON c.NM_REGION IS NOT DISTINCT FROM p.NM_REGION
 AND p.Year = CASE WHEN c.Month = 1 THEN c.Year - 1 ELSE c.Year END
 AND p.Month = CASE WHEN c.Month = 1 THEN 12 ELSE c.Month - 1 END
