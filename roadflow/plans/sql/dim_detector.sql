SELECT NB_SCATS_SITE, NB_DETECTOR, CAST(NB_SCATS_SITE AS BIGINT) * 4294967296 + NB_DETECTOR AS Detector_ID,
       CAST(NULL AS VARCHAR) AS Lane_Type, CAST(NULL AS VARCHAR) AS Movement_Direction,
       CAST(NULL AS VARCHAR) AS Description
FROM (SELECT DISTINCT NB_SCATS_SITE, NB_DETECTOR FROM loaded)
