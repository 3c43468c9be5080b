SELECT site, kind, hour AS hours, count(*) FILTER (c.hours = hour) AS order_count,
       count(*) FILTER (c.hours <= hour) AS cumulative_orders,
       coalesce(sum(value_usd) FILTER (c.hours <= hour), 0) AS cumulative_usd,
       cumulative_orders / count(*) AS cumulative_share
FROM (SELECT *, unnest(range(169)) AS hour FROM single_credit_orders) c
GROUP BY site, kind, hour
