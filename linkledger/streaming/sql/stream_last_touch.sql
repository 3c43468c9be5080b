SELECT DISTINCT order_id, event_date, session_id, touch_time, site, visitor_id, event_label, platform,
       track_time, hours
FROM last_touch
