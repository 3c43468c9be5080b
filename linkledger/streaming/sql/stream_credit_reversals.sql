SELECT order_id,
       CASE WHEN is_deleted THEN 'deleted' WHEN ord_status IS NULL THEN 'no_status' ELSE 'cancelled' END AS reason,
       change_id, changed_at, site, event_label, event_date, value_usd
FROM single_credit_orders JOIN order_changes ON order_id = ord_order_id
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND (is_deleted OR coalesce(ord_status, 'cancelled') = 'cancelled')
