WITH all_touches AS (
    WITH settings AS (SELECT * REPLACE (first_day - 9 AS first_day) FROM settings)
    SELECT * FROM ({landing_touches})
), winners AS (
    SELECT order_id, platform, track_time - touch_time AS age
    FROM tracked_orders JOIN all_touches USING (visitor_id, site)
    WHERE touch_time <= track_time AND list_contains(
        CASE kind WHEN 'DEAL' THEN deals WHEN 'L1' THEN [l1_id] WHEN 'L2' THEN [l2_id] WHEN 'L3' THEN [l3_id] END,
        target_id)
    QUALIFY touch_time = max(touch_time) OVER (PARTITION BY order_id)
), creditable AS (
    SELECT DISTINCT order_id, order_id NOT IN (SELECT order_id FROM single_credit_orders) AS lost
    FROM winners
    WHERE platform IS NOT NULL AND age < INTERVAL 169 HOURS
)
SELECT site, order_date, count(*) AS creditable_orders, count(*) FILTER (lost) AS lost_orders,
       sum(if(lost, value_usd, 0)) AS lost_usd
FROM creditable JOIN order_values USING (order_id)
GROUP BY ALL
