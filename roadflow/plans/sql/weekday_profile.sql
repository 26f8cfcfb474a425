WITH rv AS (SELECT NM_REGION, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume FROM fact GROUP BY ALL)
SELECT NM_REGION, isodow("Date") <= 5 AS weekday, Time_Label, avg(Hourly_Volume) AS avg_volume,
       count(Hourly_Volume) AS days
FROM rv GROUP BY ALL
