SELECT order_id, event_date, session_id, touch_time, w.site, visitor_id, event_label, platform, kind,
       target_id, transaction_id, track_session_id, hours, v.value_usd
FROM last_touch w JOIN order_values v USING (order_id)
WHERE platform IS NOT NULL AND hours <= 168
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_label, platform, w.site, event_date, session_id, visitor_id, transaction_id,
             track_session_id NULLS LAST) = 1
