WITH days AS (
    SELECT site, order_date, count(*) AS order_count, sum(v.value_usd) AS value_usd,
           count(seen) AS tracked_count, coalesce(sum(v.value_usd) FILTER (seen), 0) AS tracked_usd
    FROM order_values v LEFT JOIN (SELECT DISTINCT order_id, true AS seen FROM tracked_orders) USING (order_id)
    GROUP BY site, order_date
)
SELECT *, tracked_count / order_count AS coverage,
       sum(tracked_count) OVER (PARTITION BY site) / sum(order_count) OVER (PARTITION BY site) AS site_coverage
FROM days
