WITH d AS (SELECT NB_SCATS_SITE, "Date", CAST(sum(Volume) AS BIGINT) AS daily_volume FROM fact GROUP BY ALL)
SELECT NB_SCATS_SITE, "Date", daily_volume,
       CAST(sum(daily_volume) OVER w AS BIGINT) AS rolling_7d, CAST(count(daily_volume) OVER w AS INTEGER) AS days_in_window
FROM d
WINDOW w AS (PARTITION BY NB_SCATS_SITE ORDER BY "Date" RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
