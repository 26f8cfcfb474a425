WITH v AS (
  SELECT min(register_id) AS register_id, site, detector, lane_type, movement_direction, description, updated_at
  FROM detector_register GROUP BY ALL)
SELECT register_id, site, detector, lane_type, movement_direction, description, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, CAST(row_number() OVER w AS INTEGER) AS version_no,
       lead(register_id) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY site, detector ORDER BY updated_at, register_id)
