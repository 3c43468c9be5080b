SELECT source, partition_date, count(*) AS row_count, coalesce(sum(elements), 0)::BIGINT AS element_count
FROM (
    SELECT 'shop_orders' AS source, ord_created_dt AS partition_date, len(ord_item.deals) AS elements
    FROM shop_orders
    UNION ALL SELECT 'cart_packs', pck_pack_date_created_dttm::DATE, 0 FROM cart_packs
    UNION ALL SELECT 'purchase_tracks', track_date, 0 FROM purchase_tracks
    UNION ALL SELECT 'web_sessions', session_date, len(hits) FROM web_sessions
)
GROUP BY ALL
