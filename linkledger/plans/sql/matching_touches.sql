-- The touches that match each order, each once.
SELECT DISTINCT order_id, track_time, hours,
       event_date, session_id, touch_time, site, visitor_id, event_label, platform
FROM matching_pairs
