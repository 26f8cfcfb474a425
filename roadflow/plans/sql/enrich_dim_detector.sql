WITH cur AS (
  SELECT * FROM detector_register
  QUALIFY row_number() OVER (PARTITION BY site, detector ORDER BY updated_at DESC, register_id DESC) = 1)
SELECT d.NB_SCATS_SITE, d.NB_DETECTOR, CAST(d.NB_SCATS_SITE AS BIGINT) * 4294967296 + d.NB_DETECTOR AS Detector_ID,
       c.lane_type AS Lane_Type, c.movement_direction AS Movement_Direction, c.description AS Description
FROM (SELECT DISTINCT NB_SCATS_SITE, NB_DETECTOR FROM loaded) d
LEFT JOIN cur c ON c.site = d.NB_SCATS_SITE AND c.detector = d.NB_DETECTOR
