SELECT DISTINCT order_id, site, transaction_id, item_key, visitor_id, track_session_id, track_time,
       checkout_type, revenue, value_usd
FROM tracked_orders
