WITH counted AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY ord_order_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM counted WHERE NOT is_deleted
)
SELECT ord_order_id, change_id, changed_at AS valid_from,
       (SELECT min(c.changed_at) FROM counted c
        WHERE c.ord_order_id = v.ord_order_id AND (v.changed_at IS NULL OR c.changed_at > v.changed_at)) AS valid_to,
       ord_created_dt, ord_status, ord_tgmv_flg,
       ord_item.id AS item_id, ord_item.qty AS quantity, ord_item.unit_price AS unit_price
FROM versions v
