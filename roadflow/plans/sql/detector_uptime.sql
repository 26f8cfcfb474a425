WITH f AS (SELECT NB_SCATS_SITE, NB_DETECTOR, min("Date") AS first_day FROM loaded GROUP BY ALL),
e AS (SELECT NB_SCATS_SITE, NB_DETECTOR,
             CAST(unnest(generate_series(first_day, (SELECT max("Date") FROM loaded), INTERVAL 1 DAY)) AS DATE) AS "Date" FROM f),
s AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", unnest(range(96)) AS h, unnest(readings) AS v FROM loaded),
a AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", count(DISTINCT h) AS n FROM s WHERE v >= 0 GROUP BY ALL)
SELECT e.NB_SCATS_SITE, e.NB_DETECTOR, year(e."Date") AS "Year", month(e."Date") AS "Month", count(*) * 96 AS expected_slots,
       coalesce(sum(n), 0)::BIGINT AS arrived_slots, coalesce(sum(n), 0) / (count(*) * 96) AS uptime
FROM e LEFT JOIN a USING (NB_SCATS_SITE, NB_DETECTOR, "Date") GROUP BY ALL
