SELECT NM_REGION, CAST(year("Date") AS INTEGER) AS Year, CAST(month("Date") AS INTEGER) AS Month,
       CAST(sum(Volume) AS BIGINT) AS Monthly_Volume
FROM fact GROUP BY ALL
