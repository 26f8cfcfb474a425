SELECT NB_SCATS_SITE, NB_DETECTOR, "Date", count(*) AS row_count,
       CAST(sum(list_sum(list_transform(readings, lambda x: CASE WHEN x < 0 THEN 0 ELSE x END))) AS BIGINT) AS daily_volume,
       CAST(sum(len(list_filter(readings, lambda x: x IS NULL))) AS BIGINT) AS null_slots,
       CAST(sum(len(list_filter(readings, lambda x: x < 0))) AS BIGINT) AS negative_slots,
       CAST(sum(len(list_filter(readings, lambda x: x = 0))) AS BIGINT) AS zero_slots
FROM loaded GROUP BY ALL
