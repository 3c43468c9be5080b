SELECT v.site, order_date, count(*) AS order_count, sum(v.value_usd) AS value_usd,
       count(*) FILTER (hours <= 24) AS credited_orders_24,
       coalesce(sum(v.value_usd) FILTER (hours <= 24), 0) AS credited_usd_24,
       count(*) FILTER (hours <= 48) AS credited_orders_48,
       coalesce(sum(v.value_usd) FILTER (hours <= 48), 0) AS credited_usd_48,
       count(*) FILTER (hours <= 72) AS credited_orders_72,
       coalesce(sum(v.value_usd) FILTER (hours <= 72), 0) AS credited_usd_72,
       count(*) FILTER (hours <= 168) AS credited_orders_168,
       coalesce(sum(v.value_usd) FILTER (hours <= 168), 0) AS credited_usd_168,
       credited_usd_168::DOUBLE / nullif(sum(v.value_usd), 0)::DOUBLE AS credited_share
FROM order_values v LEFT JOIN single_credit_orders USING (order_id)
GROUP BY v.site, order_date
