WITH latest AS (
    SELECT DISTINCT order_id, t.*
    FROM tracked_orders JOIN landing_touches t USING (visitor_id, site)
    WHERE touch_time <= track_time AND track_time < touch_time + INTERVAL 169 HOURS
    QUALIFY touch_time = max(touch_time) OVER (PARTITION BY order_id)
), shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY order_id) AS part FROM latest
)
SELECT s.site, event_label, sum(part) AS order_credit, sum(part * value_usd) AS value_credit
FROM shares s JOIN order_values USING (order_id)
GROUP BY ALL
