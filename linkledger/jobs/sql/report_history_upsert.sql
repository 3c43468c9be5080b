SELECT *, DATE '2018-11-09' AS run_date FROM ({last_weeks_report}) WHERE event_date < DATE '2018-10-22'
UNION ALL
SELECT *, DATE '2018-11-16' FROM ({daily_attribution_report})
