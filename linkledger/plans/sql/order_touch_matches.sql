SELECT order_id, o.track_time, count(touch_time) AS touches, count(*) FILTER (hours <= 168) AS touches_168,
       min(touch_time) AS first_touch_time, max(touch_time) AS last_touch_time
FROM (SELECT DISTINCT order_id, track_time FROM tracked_orders) o
LEFT JOIN matching_touches USING (order_id)
GROUP BY ALL
