WITH n AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", unnest(list_filter(readings, lambda x: x < 0)) AS code FROM loaded)
SELECT NB_SCATS_SITE, NB_DETECTOR, code, count(*) AS slots, count(DISTINCT "Date") AS days,
       min("Date") AS first_date, max("Date") AS last_date
FROM n GROUP BY ALL
