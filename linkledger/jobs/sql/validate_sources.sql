WITH failures(source, rule, failed_rows) AS (
    SELECT 'shop_orders', 'odd_site', count(*) FROM shop_orders
    WHERE NOT regexp_full_match(coalesce(sit_site_id, ''), '[A-Z]{3}')
    UNION ALL SELECT 'shop_orders', 'no_value', count(*) FROM shop_orders
    WHERE ord_tgmv_flg AND (ord_item.qty IS NULL OR ord_item.unit_price IS NULL OR cc_usd_ratio IS NULL)
    UNION ALL SELECT 'shop_orders', 'repeated_id', count(*)
    FROM (FROM shop_orders QUALIFY count(*) OVER (PARTITION BY ord_order_id) > 1)
    UNION ALL SELECT 'shop_orders', 'unknown_pack', count(*)
    FROM shop_orders ANTI JOIN cart_packs ON ord_pack_id = pck_pack_id WHERE ord_pack_id IS NOT NULL
    UNION ALL SELECT 'cart_packs', 'several_purchases', count(*)
    FROM (FROM cart_packs QUALIFY count(DISTINCT pck_pack_purchase_id) OVER (PARTITION BY pck_pack_id) > 1)
    UNION ALL SELECT 'purchase_tracks', 'odd_site', count(*) FROM purchase_tracks
    WHERE NOT regexp_full_match(coalesce(site, ''), '[A-Z]{3}')
    UNION ALL SELECT 'purchase_tracks', 'no_key', count(*) FROM purchase_tracks
    WHERE transaction_id || item_id || product_quantity || full_visitor_id || track_time IS NULL
    UNION ALL SELECT 'web_sessions', 'odd_site', count(*) FROM web_sessions
    WHERE NOT regexp_full_match(coalesce(site, ''), '[A-Z]{3}')
    UNION ALL SELECT 'web_sessions', 'no_hits', count(*) FROM web_sessions WHERE coalesce(len(hits), 0) = 0
    UNION ALL SELECT 'web_sessions', 'double_dimension', count(*) FROM web_sessions
    WHERE list_max([len([d FOR d IN h.custom_dimensions IF d.dim_index = 1]) FOR h IN hits]) > 1
    UNION ALL SELECT 'web_sessions', 'repeated_session', count(*)
    FROM (FROM web_sessions QUALIFY count(*) OVER (PARTITION BY full_visitor_id, visit_start_time) > 1)
), sizes(source, total_rows) AS (
    SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'cart_packs', count(*) FROM cart_packs
    UNION ALL SELECT 'purchase_tracks', count(*) FROM purchase_tracks
    UNION ALL SELECT 'web_sessions', count(*) FROM web_sessions
)
SELECT source, rule, total_rows, failed_rows FROM failures JOIN sizes USING (source)
