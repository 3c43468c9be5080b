WITH direct AS (
    SELECT site, transaction_id, first(event_label ORDER BY touch_time DESC, event_label) AS event_label,
           count(*) AS orders, sum(value_usd) AS usd
    FROM single_credit_orders GROUP BY site, transaction_id
), halo AS (
    SELECT t.site, transaction_id, count(*) AS orders, sum(value_usd) AS usd
    FROM (SELECT DISTINCT site, transaction_id, order_id FROM order_transactions) t
    JOIN order_values USING (order_id)
    ANTI JOIN single_credit_orders USING (order_id)
    GROUP BY ALL
)
SELECT site, event_label, count(*) AS baskets, sum(direct.orders)::BIGINT AS direct_orders,
       sum(direct.usd) AS direct_usd, coalesce(sum(halo.orders), 0)::BIGINT AS halo_orders,
       coalesce(sum(halo.usd), 0) AS halo_usd
FROM direct LEFT JOIN halo USING (site, transaction_id)
GROUP BY site, event_label
