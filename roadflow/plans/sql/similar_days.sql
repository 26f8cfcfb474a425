WITH s AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", unnest(range(96)) AS h, unnest(readings) AS v FROM loaded),
c AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", h, max(v) AS v FROM s WHERE v >= 0 GROUP BY ALL),
q AS (SELECT NB_SCATS_SITE, "Date", h, sum(v) AS v FROM c GROUP BY ALL),
days AS (SELECT DISTINCT NB_SCATS_SITE, "Date" FROM q),
p AS (SELECT d.*, g.h, coalesce(q.v, 0) AS v FROM days d CROSS JOIN (SELECT unnest(range(96)) AS h) g LEFT JOIN q USING (NB_SCATS_SITE, "Date", h)),
pairs AS (SELECT a.NB_SCATS_SITE, a."Date", b."Date" AS similar_date, sum(abs(a.v - b.v)) AS distance
          FROM p a JOIN p b ON a.NB_SCATS_SITE = b.NB_SCATS_SITE AND a.h = b.h AND b."Date" < a."Date" GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY NB_SCATS_SITE, "Date" ORDER BY distance, similar_date DESC) AS place FROM pairs)
SELECT NB_SCATS_SITE, "Date", place::INT AS rank, similar_date, distance::BIGINT AS distance FROM r WHERE place <= 3
