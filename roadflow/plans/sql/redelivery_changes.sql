WITH ranked AS (
  SELECT folder, "Date", source_file,
         row_number() OVER (PARTITION BY folder, "Date" ORDER BY arrived_at, source_file) AS pos,
         count(*) OVER (PARTITION BY folder, "Date") AS n
  FROM load_plan WHERE accepted),
sides AS (
  SELECT folder, "Date", source_file, CASE WHEN pos = 1 THEN 'first' ELSE 'last' END AS side
  FROM ranked WHERE n > 1 AND (pos = 1 OR pos = n)),
lines AS (
  SELECT DISTINCT s.folder, s."Date", s.side, r.NB_SCATS_SITE, r.NB_DETECTOR,
         list_transform(list_value(*COLUMNS('^V[0-9][0-9]$')), lambda x: coalesce(x, -2147483648)) AS rd,
         r.NM_REGION AS reg, r.CT_ALARM_24HOUR AS al
  FROM raw r JOIN sides s ON s.source_file = r.source_file AND s."Date" = r."Date"),
per_key AS (
  SELECT folder, "Date", NB_SCATS_SITE, NB_DETECTOR, side,
         list_sort(list({'rd': rd, 'reg': reg, 'al': al})) AS lines
  FROM lines GROUP BY ALL),
both_sides AS (
  SELECT coalesce(a.folder, b.folder) AS folder, coalesce(a."Date", b."Date") AS "Date",
         coalesce(a.NB_SCATS_SITE, b.NB_SCATS_SITE) AS NB_SCATS_SITE,
         coalesce(a.NB_DETECTOR, b.NB_DETECTOR) AS NB_DETECTOR, a.lines AS la, b.lines AS lb
  FROM (SELECT * FROM per_key WHERE side = 'first') a
  FULL JOIN (SELECT * FROM per_key WHERE side = 'last') b
    ON a.folder = b.folder AND a."Date" = b."Date" AND a.NB_SCATS_SITE = b.NB_SCATS_SITE
   AND a.NB_DETECTOR = b.NB_DETECTOR)
SELECT folder, "Date", NB_SCATS_SITE, NB_DETECTOR,
       CASE WHEN la IS NULL THEN 'added' WHEN lb IS NULL THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN la IS NOT NULL AND lb IS NOT NULL THEN CAST(len(list_filter(range(1, 97), lambda i:
            list_sort(list_distinct(list_transform(la, lambda l: l.rd[i])))
            <> list_sort(list_distinct(list_transform(lb, lambda l: l.rd[i]))))) AS INTEGER) END AS changed_slots,
       CASE WHEN la IS NOT NULL AND lb IS NOT NULL THEN
            list_sort(list_distinct(list_transform(la, lambda l: coalesce(l.reg, chr(0) || 'null'))))
            <> list_sort(list_distinct(list_transform(lb, lambda l: coalesce(l.reg, chr(0) || 'null')))) END AS region_changed
FROM both_sides
WHERE la IS DISTINCT FROM lb
