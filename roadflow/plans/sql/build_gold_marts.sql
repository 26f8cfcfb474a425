WITH flags AS (
  SELECT *, coalesce(Hourly_Volume > 50, false) AS Congestion_Flag,
         CASE WHEN Hourly_Volume > 100 THEN 'High' WHEN Hourly_Volume > 75 THEN 'Medium'
              WHEN Hourly_Volume > 50 THEN 'Low' ELSE 'Normal' END AS Congestion_Level
  FROM (SELECT NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume
        FROM fact GROUP BY ALL))
SELECT * FROM flags
