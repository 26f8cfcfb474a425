WITH s AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", unnest(range(96)) AS h, unnest(readings) AS v FROM loaded),
c AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", h, max(v) AS v FROM s WHERE v >= 0 GROUP BY ALL),
q AS (SELECT NB_SCATS_SITE, "Date", h, sum(v) AS v FROM c GROUP BY ALL),
hours AS (SELECT NB_SCATS_SITE, "Date", (h // 4)::INT AS clock_hour, sum(v) AS v, max(v) AS peak FROM q GROUP BY ALL),
m AS (SELECT NB_SCATS_SITE, sum(v) / count(DISTINCT "Date") AS day FROM hours GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY NB_SCATS_SITE ORDER BY v DESC, "Date", clock_hour) AS place FROM hours)
SELECT NB_SCATS_SITE, "Date" AS design_date, clock_hour, v::BIGINT AS design_volume, v / nullif(day, 0) AS k_factor,
       v / nullif(4 * peak, 0) AS peak_hour_factor
FROM r JOIN m USING (NB_SCATS_SITE) WHERE place = 30
