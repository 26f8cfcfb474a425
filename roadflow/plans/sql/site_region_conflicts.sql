SELECT NB_SCATS_SITE,
       CAST(count(DISTINCT NM_REGION) + max(CASE WHEN NM_REGION IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS region_values,
       coalesce(list_sort(list_distinct(list(NM_REGION) FILTER (WHERE NM_REGION IS NOT NULL))), []) AS regions,
       bool_or(NM_REGION IS NULL) AS has_null
FROM loaded
GROUP BY NB_SCATS_SITE
HAVING count(DISTINCT NM_REGION) + max(CASE WHEN NM_REGION IS NULL THEN 1 ELSE 0 END) > 1
