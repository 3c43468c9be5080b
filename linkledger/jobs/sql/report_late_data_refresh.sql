WITH shop_orders AS (SELECT * FROM changed_orders), web_sessions AS (SELECT * FROM merged_sessions)
SELECT * FROM ({daily_attribution_report})
