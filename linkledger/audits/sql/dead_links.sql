WITH sold(kind, target_id) AS (
    SELECT 'DEAL', unnest(ord_item.deals) FROM shop_orders
    UNION SELECT 'L1', ord_category.id_l1 FROM shop_orders
    UNION SELECT 'L2', ord_category.id_l2 FROM shop_orders
    UNION SELECT 'L3', ord_category.id_l3 FROM shop_orders
)
SELECT site, event_label,
       CASE WHEN coalesce(kind, '') NOT IN ('DEAL', 'L1', 'L2', 'L3') THEN 'no_kind'
            WHEN target_id IS NULL THEN 'no_id'
            ELSE 'unsold_target' END AS reason,
       count(*) AS touches, count(DISTINCT session_id) AS sessions,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM landing_touches ANTI JOIN sold USING (kind, target_id)
GROUP BY ALL
