WITH p AS (SELECT DISTINCT NB_SCATS_SITE, NB_DETECTOR, "Date" FROM loaded),
f AS (SELECT NB_SCATS_SITE, NB_DETECTOR, min("Date") AS first_day FROM p GROUP BY ALL),
c AS (SELECT NB_SCATS_SITE, NB_DETECTOR,
             CAST(unnest(generate_series(first_day, (SELECT max("Date") FROM loaded), INTERVAL 1 DAY)) AS DATE) AS "Date"
      FROM f)
SELECT * FROM c
EXCEPT
SELECT * FROM p
