WITH c AS (SELECT NM_REGION, count(*) AS row_count FROM loaded GROUP BY ALL)
SELECT c.NM_REGION, upper(trim(c.NM_REGION)) AS region_key, r.region_code AS matched_code, r.region_name, r.district,
       c.row_count
FROM c LEFT JOIN region_codes r ON r.region_code = upper(trim(c.NM_REGION))
