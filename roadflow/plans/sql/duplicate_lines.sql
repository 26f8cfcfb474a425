SELECT NB_SCATS_SITE, NB_DETECTOR, QT_INTERVAL_COUNT, source_file, copies
FROM (SELECT *, count(*) AS copies FROM detector_counts GROUP BY ALL)
WHERE copies > 1
