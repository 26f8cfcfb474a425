WITH t AS (SELECT NB_SCATS_SITE, NB_DETECTOR, CAST(sum(Volume) AS BIGINT) AS total_volume FROM fact GROUP BY ALL)
SELECT NB_SCATS_SITE, NB_DETECTOR, total_volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY NB_SCATS_SITE ORDER BY total_volume DESC NULLS LAST, NB_DETECTOR) AS rank FROM t)
WHERE rank <= 1
