SELECT NM_REGION, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume
FROM fact
GROUP BY ALL
