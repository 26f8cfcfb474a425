SELECT NM_REGION, NB_SCATS_SITE, NB_DETECTOR, "Date", CAST(Hour // 4 AS INTEGER) AS clock_hour,
       CAST(sum(Volume) AS BIGINT) AS volume, count(Volume) AS slots_reported
FROM fact GROUP BY ALL
