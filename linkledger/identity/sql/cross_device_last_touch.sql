WITH devices AS (
    SELECT visitor_id, visitor_id AS device FROM tracked_orders
    UNION
    SELECT a.visitor_id, b.visitor_id FROM identity_clusters a JOIN identity_clusters b USING (cluster_id)
), winners AS (
    SELECT DISTINCT order_id, event_date, session_id, touch_time, t.site, t.visitor_id, event_label, platform,
           (epoch_us(track_time) - epoch_us(touch_time)) // 3600000000 AS hours
    FROM tracked_orders o
    JOIN devices USING (visitor_id)
    JOIN landing_touches t ON t.visitor_id = device AND t.site = o.site
    WHERE touch_time <= track_time AND list_contains(
        CASE kind WHEN 'DEAL' THEN deals WHEN 'L1' THEN [l1_id] WHEN 'L2' THEN [l2_id] WHEN 'L3' THEN [l3_id] END,
        target_id)
    QUALIFY touch_time = max(touch_time) OVER (PARTITION BY order_id)
)
SELECT *, NOT EXISTS (
    SELECT * FROM tracked_orders o WHERE o.order_id = w.order_id AND o.visitor_id = w.visitor_id
) AS other_device
FROM winners w
