WITH v AS (
  SELECT NM_REGION, Volume,
         row_number() OVER (PARTITION BY NM_REGION ORDER BY Volume) AS rn,
         count(*) OVER (PARTITION BY NM_REGION) AS n
  FROM fact WHERE Volume IS NOT NULL)
SELECT NM_REGION, any_value(n) AS n_values,
       CAST(min(Volume) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(Volume) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90,
       CAST(min(Volume) FILTER (WHERE rn >= ceil(0.99 * n)) AS INTEGER) AS p99
FROM v GROUP BY NM_REGION
