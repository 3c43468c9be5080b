-- The order table after the change log was merged into it.
SELECT *, NULL::BIGINT AS change_id FROM shop_orders ANTI JOIN order_changes USING (ord_order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_deleted) FROM order_changes
QUALIFY row_number() OVER (PARTITION BY ord_order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
