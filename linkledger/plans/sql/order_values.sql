SELECT order_id, min(site) AS site, min(order_date) AS order_date, min(buyer_id) AS buyer_id,
       count(*) AS line_count, count(*) - count(value_usd) AS unpriced_lines,
       coalesce(sum(value_usd), 0) AS value_usd
FROM (SELECT DISTINCT * FROM clean_orders)
GROUP BY order_id
