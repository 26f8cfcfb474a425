WITH d AS (SELECT NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date", Hour, sum(Volume) AS v FROM fact GROUP BY ALL),
c AS (SELECT DISTINCT upper(trim(NM_REGION)) AS region_key, NB_SCATS_SITE AS site, "Date", Hour FROM d WHERE v > 50),
o AS (SELECT * FROM c WHERE NOT EXISTS (
        SELECT 1 FROM c b WHERE b.region_key IS NOT DISTINCT FROM c.region_key AND b.site = c.site AND b."Date" = c."Date" AND b.Hour = c.Hour - 1)),
n AS (SELECT region_key, site, count(DISTINCT "Date") AS from_dates FROM o GROUP BY ALL),
p AS (SELECT a.region_key, a.site AS from_site, b.site AS to_site, count(DISTINCT a."Date") AS spread_dates
      FROM o a JOIN o b ON a.region_key IS NOT DISTINCT FROM b.region_key AND a."Date" = b."Date" AND a.site <> b.site AND b.Hour - a.Hour IN (1, 2)
      GROUP BY ALL)
SELECT p.region_key, from_site, to_site, from_dates, spread_dates, spread_dates / from_dates AS share
FROM p JOIN n ON p.region_key IS NOT DISTINCT FROM n.region_key AND p.from_site = n.site
WHERE spread_dates >= 5 AND spread_dates / from_dates >= 0.5
