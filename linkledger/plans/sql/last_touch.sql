SELECT event_date, session_id, touch_time, site, visitor_id, event_label, platform, kind, target_id, order_id,
       transaction_id, buyer_id, item_key, track_session_id, track_time, checkout_type, value_usd, hours
FROM (SELECT DISTINCT * FROM matching_pairs)
QUALIFY touch_time = max(touch_time) OVER (PARTITION BY order_id)
