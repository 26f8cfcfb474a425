WITH s AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", unnest(range(96)) AS h, unnest(readings) AS v FROM loaded),
c AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", h, max(v) FILTER (v >= 0) AS v FROM s GROUP BY ALL),
d AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", CASE WHEN count(v) = 96 THEN sum(v) END AS v FROM c GROUP BY ALL),
w AS (SELECT NB_SCATS_SITE, NB_DETECTOR, year("Date") AS "Year", month("Date") AS "Month", dayofweek("Date") AS wd,
             count(v) AS n, avg(v) AS m FROM d GROUP BY ALL)
SELECT NB_SCATS_SITE, NB_DETECTOR, "Year", "Month", sum(n)::INT AS complete_days, count(m)::INT AS weekdays_covered,
       avg(m) AS average_daily_traffic
FROM w GROUP BY ALL
