WITH daily AS (
    SELECT site, event_label, event_date AS day, count(DISTINCT session_id) AS n FROM landing_touches GROUP BY ALL
), judged AS (
    SELECT range::DATE AS event_date FROM range(DATE '2018-10-29', DATE '2018-11-16', INTERVAL 1 DAY)
), days AS (
    SELECT site, event_label, event_date, sum(if(day = event_date, n, 0))::BIGINT AS sessions,
           sum(if(day < event_date, n, 0)) AS week
    FROM daily JOIN judged ON event_date - day BETWEEN 0 AND 7
    GROUP BY site, event_label, event_date
)
SELECT * EXCLUDE (week), week / 7 AS baseline,
       CASE WHEN (7 * sessions - week) * (7 * sessions - week) <= 9 * greatest(7 * week, 49) THEN 'normal'
            WHEN 7 * sessions > week THEN 'spike'
            ELSE 'drop' END AS flag
FROM days
