WITH rv AS (SELECT NM_REGION, "Date", Time_Label, CAST(sum(Volume) AS BIGINT) AS Hourly_Volume FROM fact GROUP BY ALL)
SELECT NM_REGION, "Date", CAST(rank AS INTEGER) AS rank, Time_Label, Hourly_Volume FROM (
  SELECT *, row_number() OVER (PARTITION BY NM_REGION, "Date" ORDER BY Hourly_Volume DESC, Time_Label) AS rank
  FROM rv WHERE Hourly_Volume IS NOT NULL)
WHERE rank <= 3
