WITH f AS (
  SELECT r.region_code, year("Date")::INT AS "Year", month("Date")::INT AS "Month", isodow("Date") < 6 AS weekday, Hour // 4 AS hour, sum(Volume) AS v
  FROM fact LEFT JOIN region_codes r ON r.region_code = upper(trim(NM_REGION)) GROUP BY ALL),
p AS (SELECT region_code, "Year", "Month",
             first(hour ORDER BY v DESC, hour) FILTER (weekday AND v IS NOT NULL) AS weekday_peak,
             first(hour ORDER BY v DESC, hour) FILTER (NOT weekday AND v IS NOT NULL) AS weekend_peak
      FROM f GROUP BY ALL)
SELECT p.*, p.weekend_peak - p.weekday_peak AS weekend_shift, p.weekday_peak - q.weekday_peak AS weekday_change,
       p.weekend_peak - q.weekend_peak AS weekend_change
FROM p LEFT JOIN p q ON q.region_code IS NOT DISTINCT FROM p.region_code AND q."Year" * 12 + q."Month" = p."Year" * 12 + p."Month" - 1
