WITH cur AS (
  SELECT * FROM detector_register
  QUALIFY row_number() OVER (PARTITION BY site, detector ORDER BY updated_at DESC, register_id DESC) = 1),
d AS (SELECT NB_SCATS_SITE, NB_DETECTOR, sum(Volume) AS v FROM fact GROUP BY ALL)
SELECT lower(regexp_replace(trim(c.lane_type), '\s+', ' ', 'g')) AS lane_key, count(*) AS detectors,
       CAST(sum(d.v) AS BIGINT) AS total_volume
FROM d LEFT JOIN cur c ON c.site = d.NB_SCATS_SITE AND c.detector = d.NB_DETECTOR
GROUP BY ALL
