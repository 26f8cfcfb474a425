WITH k AS (SELECT *, upper(trim(NM_REGION)) AS region_key FROM fact),
slot_sums AS (SELECT region_key, "Date", Time_Label, sum(Volume) AS v FROM k GROUP BY ALL),
peak AS (
  SELECT region_key, "Date", Time_Label AS peak_label, v AS peak_volume FROM slot_sums WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region_key, "Date" ORDER BY v DESC, Time_Label) = 1),
det AS (SELECT region_key, "Date", NB_SCATS_SITE, NB_DETECTOR, Time_Label, sum(Volume) AS v FROM k GROUP BY ALL),
day AS (
  SELECT region_key, "Date", CAST(sum(Volume) AS BIGINT) AS total_volume,
         count(DISTINCT (NB_SCATS_SITE, NB_DETECTOR)) AS detectors
  FROM k GROUP BY ALL),
cong AS (SELECT region_key, "Date", count(*) FILTER (WHERE v > 50) AS congested_slots FROM det GROUP BY ALL)
SELECT d.region_key, d."Date", r.region_name, d.total_volume, p.peak_label, CAST(p.peak_volume AS BIGINT) AS peak_volume,
       c.congested_slots, d.detectors
FROM day d
JOIN cong c ON c.region_key IS NOT DISTINCT FROM d.region_key AND c."Date" = d."Date"
LEFT JOIN peak p ON p.region_key IS NOT DISTINCT FROM d.region_key AND p."Date" = d."Date"
LEFT JOIN region_codes r ON r.region_code = d.region_key
