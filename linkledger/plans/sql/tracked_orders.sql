SELECT order_id, order_date, site, pack_id, transaction_id, item_key, quantity, unit_price, tgmv_flag,
       usd_ratio, buyer_id, l1_id, l1_name, l2_id, l2_name, l3_id, l3_name, deals, value_usd,
       track_date, visitor_id, track_session_id, track_time, checkout_type,
       round(revenue_micros * 0.000001, 2)::DECIMAL(38, 2) AS revenue
FROM order_transactions JOIN clean_tracks USING (site, transaction_id, item_key, quantity)
QUALIFY track_time IS NOT DISTINCT FROM max(track_time) OVER (PARTITION BY order_id)
