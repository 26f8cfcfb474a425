WITH v AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", Time_Label, sum(Volume)::BIGINT AS volume FROM fact GROUP BY ALL),
c AS (SELECT * FROM detector_capacity
      QUALIFY row_number() OVER (PARTITION BY site, detector, valid_from ORDER BY capacity_id DESC) = 1),
j AS (SELECT v.*, c.capacity FROM v ASOF LEFT JOIN c
      ON c.site = v.NB_SCATS_SITE AND c.detector = v.NB_DETECTOR AND v."Date" >= c.valid_from),
u AS (SELECT *, CASE WHEN capacity > 0 THEN volume / capacity END AS utilisation FROM j)
SELECT *, CASE WHEN capacity > 0 THEN CASE WHEN utilisation > 1 THEN 'High' WHEN utilisation > 0.75 THEN 'Medium'
          WHEN utilisation > 0.5 THEN 'Low' ELSE 'Normal' END END AS Utilisation_Level
FROM u
