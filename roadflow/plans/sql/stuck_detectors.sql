WITH d AS (
  SELECT DISTINCT NB_SCATS_SITE, NB_DETECTOR, "Date",
         list_transform(readings, lambda x: CASE WHEN x < 0 THEN 0 ELSE x END) AS r
  FROM loaded),
slots AS (SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", r, unnest(range(96)) AS s FROM d),
vals AS (SELECT *, r[s + 1] AS v FROM slots),
runs AS (
  SELECT *, s - row_number() OVER (PARTITION BY NB_SCATS_SITE, NB_DETECTOR, "Date", r, v ORDER BY s) AS grp
  FROM vals WHERE v IS NOT NULL AND v > 0),
best AS (
  SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", r, min(s) AS run_start, count(*) AS run_length, any_value(v) AS run_value
  FROM runs GROUP BY NB_SCATS_SITE, NB_DETECTOR, "Date", r, v, grp
  QUALIFY row_number() OVER (PARTITION BY NB_SCATS_SITE, NB_DETECTOR, "Date", r ORDER BY count(*) DESC, min(s)) = 1)
SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", 'all_zero' AS kind, 0 AS run_start, 96 AS run_length, 0 AS run_value
FROM d WHERE list_bool_and(list_transform(r, lambda x: coalesce(x = 0, false)))
UNION ALL
SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", 'flat_run', CAST(run_start AS INTEGER), CAST(run_length AS INTEGER), run_value
FROM best WHERE run_length >= 12
