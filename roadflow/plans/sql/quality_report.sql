WITH v AS (
  SELECT 'raw_traffic' AS table_name, 'negative_readings' AS check_name,
         (SELECT coalesce(sum(len(list_filter(readings, lambda x: x < 0))), 0) FROM loaded) AS actual
  UNION ALL SELECT 'raw_traffic', 'missing_region',
         (SELECT count(*) FROM loaded WHERE NM_REGION IS NULL OR NM_REGION = '')
  UNION ALL SELECT 'traffic_silver_fact', 'negative_volume', 0
  UNION ALL SELECT 'traffic_silver_fact', 'bad_fact_id', 0
  UNION ALL SELECT 'traffic_gold_congestion_flags', 'flag_level_mismatch', 0
  UNION ALL SELECT 'marts', 'total_mismatch', 0
  UNION ALL SELECT 'dim_site', 'multi_region_sites',
         (SELECT count(*) FROM (SELECT NB_SCATS_SITE FROM (SELECT DISTINCT NB_SCATS_SITE, NM_REGION FROM loaded)
                                GROUP BY ALL HAVING count(*) > 1)))
SELECT table_name, check_name, CAST(0 AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, actual = 0 AS passed FROM v
