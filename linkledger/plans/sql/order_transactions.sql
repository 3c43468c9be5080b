SELECT o.*, coalesce(purchase_id, order_id)::VARCHAR AS transaction_id, site || item_id AS item_key
FROM clean_orders o LEFT JOIN pack_purchases USING (pack_id)
