WITH file_readings AS (
  SELECT NB_SCATS_SITE AS site, NB_DETECTOR AS detector, "Date" AS day, unnest(range(96)) AS slot, unnest(readings) AS reading
  FROM loaded),
live_readings AS (
  SELECT site, detector, CAST(interval_start AS DATE) AS day,
         hour(interval_start) * 4 + minute(interval_start) // 15 AS slot, volume AS reading
  FROM detector_stream
  QUALIFY row_number() OVER (PARTITION BY site, detector, interval_start ORDER BY received_at DESC, message_id DESC) = 1),
texts AS (
  SELECT DISTINCT file_id, source_file, arrived_at, string_split(rtrim(replace(content, chr(13), ''), chr(10)), chr(10)) AS lines
  FROM delivered_files),
split AS (
  SELECT file_id, source_file, arrived_at, ',' || lines[1] AS header, ',' || unnest(lines[2:]) AS line FROM texts),
fields AS (
  SELECT file_id, source_file, arrived_at, string_split(header[2:], ',') AS names,
         list_transform(regexp_extract_all(line, ',("([^"]|"")*"|[^,]*)'), lambda x: x[2:]) AS found
  FROM split),
-- Names and numbers hold neither commas nor quotes, so only their places matter here.
contractor AS (
  SELECT file_id, source_file, arrived_at, regexp_extract(source_file, '^(.*)/', 1) AS folder,
         found[list_position(names, 'NB_SCATS_SITE')] AS site, found[list_position(names, 'NB_DETECTOR')] AS detector,
         CASE WHEN regexp_full_match(found[list_position(names, 'QT_INTERVAL_COUNT')], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(found[list_position(names, 'QT_INTERVAL_COUNT')], '%d/%m/%Y') AS DATE) END AS day,
         list_transform(range(96), lambda i: found[list_position(names, 'V' || lpad(CAST(i AS VARCHAR), 2, '0'))]) AS readings
  FROM fields),
valid AS (SELECT file_id FROM contractor GROUP BY file_id HAVING count(*) = count(day)),
newest AS (
  SELECT folder, day, arg_max(file_id, (arrived_at, source_file, file_id)) AS file_id
  FROM contractor WHERE file_id IN (SELECT file_id FROM valid) GROUP BY ALL),
contractor_readings AS (
  SELECT CAST(site AS INTEGER) AS site, CAST(detector AS INTEGER) AS detector, day, unnest(range(96)) AS slot,
         unnest(list_transform(readings, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END)) AS reading
  FROM contractor JOIN newest USING (folder, day, file_id)
  WHERE regexp_full_match(site, '[+-]?[0-9]+') AND regexp_full_match(detector, '[+-]?[0-9]+')),
counts AS (
  SELECT site, detector, day, slot, max(reading) FILTER (feed = 1 AND reading >= 0) AS a,
         max(reading) FILTER (feed = 2 AND reading >= 0) AS b, max(reading) FILTER (feed = 3 AND reading >= 0) AS c
  FROM (SELECT 1 AS feed, * FROM file_readings UNION ALL SELECT 2, * FROM live_readings UNION ALL SELECT 3, * FROM contractor_readings)
  GROUP BY ALL)
SELECT site AS NB_SCATS_SITE, detector AS NB_DETECTOR, day AS "Date",
       CAST(count(a) AS INTEGER) AS file_slots,
       CAST(count(*) FILTER (a IS NULL AND b IS NOT NULL) AS INTEGER) AS live_slots,
       CAST(count(*) FILTER (a IS NULL AND b IS NULL AND c IS NOT NULL) AS INTEGER) AS contractor_slots,
       CAST(96 - count(coalesce(a, b, c)) AS INTEGER) AS missing_slots,
       CAST(sum(coalesce(a, b, c)) AS BIGINT) AS daily_volume
FROM counts GROUP BY ALL
