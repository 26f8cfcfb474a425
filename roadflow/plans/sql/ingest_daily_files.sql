SELECT NB_SCATS_SITE, QT_INTERVAL_COUNT, NB_DETECTOR, readings, NM_REGION, CT_ALARM_24HOUR, source_file, arrived_at, "Date"
FROM loaded
