WITH f AS (
  SELECT r.district, r.region_code, Volume
  FROM fact LEFT JOIN region_codes r ON r.region_code = upper(trim(fact.NM_REGION)))
SELECT 'region' AS level, district, region_code, CAST(sum(Volume) AS BIGINT) AS volume FROM f GROUP BY district, region_code
UNION ALL
SELECT 'district', district, NULL, CAST(sum(Volume) AS BIGINT) FROM f GROUP BY district
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(Volume) AS BIGINT) FROM f
