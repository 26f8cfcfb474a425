WITH rv AS (SELECT NM_REGION, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume FROM fact GROUP BY ALL)
SELECT NM_REGION, "Date",
       list_transform(range(96), lambda s: (list(Hourly_Volume ORDER BY Time_Label))[s + 1]) AS slot_volumes,
       CAST(sum(Hourly_Volume) AS BIGINT) AS day_total
FROM rv GROUP BY NM_REGION, "Date"
