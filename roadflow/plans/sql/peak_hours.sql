WITH rv AS (SELECT NM_REGION, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume FROM fact GROUP BY ALL),
h AS (SELECT NM_REGION, CAST(substr(Time_Label, 1, 2) AS INTEGER) AS clock_hour, CAST(sum(Hourly_Volume) AS BIGINT) AS volume
      FROM rv GROUP BY ALL)
SELECT NM_REGION, clock_hour, volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY NM_REGION ORDER BY volume DESC NULLS LAST, clock_hour) AS rank FROM h)
WHERE rank <= 1
