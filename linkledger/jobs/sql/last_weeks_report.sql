WITH settings AS (SELECT * REPLACE (first_day - 7 AS first_day, last_day - 7 AS last_day) FROM settings)
SELECT * FROM ({daily_attribution_report})
