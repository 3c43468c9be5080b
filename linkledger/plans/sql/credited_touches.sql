SELECT event_date, session_id, touch_time, site, visitor_id, event_label, platform,
       order_id, transaction_id, buyer_id, item_key, hours, if(order_id IS NULL, 0, value_usd) AS value_usd
FROM landing_touches
LEFT JOIN last_touch USING (event_date, session_id, touch_time, site, visitor_id, event_label, platform)
