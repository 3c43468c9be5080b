SELECT DISTINCT order_id, order_date, site, transaction_id, item_key, quantity
FROM order_transactions o
WHERE NOT EXISTS (
    FROM clean_tracks t
    WHERE t.site = o.site AND t.transaction_id = o.transaction_id AND t.item_key = o.item_key
      AND t.quantity = o.quantity AND t.track_date - o.order_date IN (0, 1))
