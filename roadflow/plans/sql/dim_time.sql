SELECT "Date", CAST(h AS INTEGER) AS Hour, CAST(year("Date") AS INTEGER) AS Year,
       CAST(month("Date") AS INTEGER) AS Month, dayname("Date") AS DayOfWeek, isodow("Date") <= 5 AS WeekdayFlag
FROM (SELECT "Date", unnest(range(96)) AS h FROM (SELECT DISTINCT "Date" FROM loaded))
