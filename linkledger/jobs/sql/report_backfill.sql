(WITH settings AS (SELECT * REPLACE (first_day - 2 AS first_day, last_day - 2 AS last_day) FROM settings)
 SELECT DATE '2018-11-14' AS run_date, * FROM ({daily_attribution_report}))
UNION ALL
(WITH settings AS (SELECT * REPLACE (first_day - 1 AS first_day, last_day - 1 AS last_day) FROM settings)
 SELECT DATE '2018-11-15', * FROM ({daily_attribution_report}))
UNION ALL
SELECT DATE '2018-11-16', * FROM ({daily_attribution_report})
