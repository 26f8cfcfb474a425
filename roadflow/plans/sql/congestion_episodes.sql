WITH flags AS (
  SELECT *, coalesce(Hourly_Volume > 50, false) AS Congestion_Flag,
         CASE WHEN Hourly_Volume > 100 THEN 'High' WHEN Hourly_Volume > 75 THEN 'Medium'
              WHEN Hourly_Volume > 50 THEN 'Low' ELSE 'Normal' END AS Congestion_Level
  FROM (SELECT NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume
        FROM fact GROUP BY ALL)),
c AS (SELECT NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date",
             CAST(substr(Time_Label, 1, 2) AS INTEGER) * 4 + CAST(substr(Time_Label, 4, 2) AS INTEGER) // 15 AS slot,
             Hourly_Volume
      FROM flags WHERE Congestion_Flag),
i AS (SELECT *, slot - row_number() OVER (PARTITION BY NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date" ORDER BY slot) AS island FROM c)
SELECT NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date",
       printf('%02d:%02d', min(slot) // 4, (min(slot) % 4) * 15) AS start_label,
       printf('%02d:%02d', max(slot) // 4, (max(slot) % 4) * 15) AS end_label,
       CAST(count(*) AS INTEGER) AS slots, max(Hourly_Volume) AS peak_volume
FROM i GROUP BY NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date", island
