SELECT * FROM daily_attribution_report
