WITH lines AS (
    SELECT DISTINCT *, order_id IN (SELECT order_id FROM single_credit_orders) AS credited FROM clean_orders
)
SELECT (3 - grouping(l1_id) - grouping(l2_id) - grouping(l3_id))::INT AS depth, site, l1_id, l2_id, l3_id,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (credited) AS credited_orders,
       coalesce(sum(lines.value_usd), 0) AS value_usd,
       coalesce(sum(lines.value_usd) FILTER (credited), 0) AS credited_usd,
       credited_usd::DOUBLE / nullif(sum(lines.value_usd), 0)::DOUBLE AS credited_share
FROM lines
GROUP BY site, ROLLUP (l1_id, l2_id, l3_id)
