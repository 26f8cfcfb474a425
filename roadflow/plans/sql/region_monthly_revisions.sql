WITH
-- Every report is summed anew: after each accepted file, over the deliveries that count by then.
files AS (
  SELECT source_file, any_value(arrived_at) AS arrived_at,
         row_number() OVER (ORDER BY any_value(arrived_at), source_file) AS pos
  FROM load_plan WHERE accepted GROUP BY source_file),
sums AS (
  SELECT r.source_file, r."Date", r.NM_REGION,
         sum(list_sum(list_transform(list_value(*COLUMNS('^V[0-9][0-9]$')), lambda x: CASE WHEN x < 0 THEN 0 ELSE x END))) AS volume
  FROM raw r GROUP BY ALL),
dates AS (SELECT k.folder, k."Date", f.pos, k.source_file FROM load_plan k JOIN files f USING (source_file)),
current AS (
  SELECT f.pos, d.folder, d."Date", arg_max(d.source_file, d.pos) AS source_file
  FROM files f JOIN dates d ON d.pos <= f.pos GROUP BY ALL),
reports AS (
  SELECT c.pos, s.NM_REGION, CAST(year(s."Date") AS INTEGER) AS Year, CAST(month(s."Date") AS INTEGER) AS Month,
         CAST(sum(s.volume) AS BIGINT) AS volume
  FROM current c JOIN sums s ON s.source_file = c.source_file AND s."Date" = c."Date" GROUP BY ALL),
months AS (SELECT DISTINCT NM_REGION, Year, Month FROM reports),
steps AS (
  SELECT f.source_file, f.arrived_at, m.NM_REGION, m.Year, m.Month, r.volume AS new_volume,
         lag(r.volume) OVER (PARTITION BY m.NM_REGION, m.Year, m.Month ORDER BY f.pos) AS previous_volume
  FROM files f CROSS JOIN months m
  LEFT JOIN reports r ON r.pos = f.pos AND r.NM_REGION IS NOT DISTINCT FROM m.NM_REGION AND r.Year = m.Year AND r.Month = m.Month)
SELECT source_file, arrived_at, NM_REGION, Year, Month, previous_volume, new_volume
FROM steps WHERE previous_volume IS DISTINCT FROM new_volume
