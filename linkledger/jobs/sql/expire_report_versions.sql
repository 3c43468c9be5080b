WITH mondays_report AS (
    WITH settings AS (SELECT * REPLACE (first_day - 4 AS first_day, last_day - 4 AS last_day) FROM settings)
    SELECT * FROM ({daily_attribution_report})
)
SELECT DATE '2018-11-09' AS run_date, DATE '2018-11-12' AS replaced_on, 'expired' AS status,
       count(*) AS published_rows, 0::BIGINT AS stored_rows, 0::DECIMAL(38, 2) AS stored_tgmv
FROM last_weeks_report
UNION ALL
SELECT DATE '2018-11-12', DATE '2018-11-16', 'kept', count(*), count(*), coalesce(sum(tgmv_168), 0)
FROM mondays_report
UNION ALL
SELECT DATE '2018-11-16', NULL, 'live', count(*), count(*), coalesce(sum(tgmv_168), 0)
FROM daily_attribution_report
