SELECT site, platform,
       CASE WHEN track_session_id IS NULL THEN 'unknown' WHEN track_session_id = session_id THEN 'same'
            ELSE 'return' END AS visit,
       checkout_type, count(*) AS order_count, sum(value_usd) AS value_usd, avg(hours) AS mean_hours
FROM single_credit_orders
JOIN (SELECT order_id, min(checkout_type) AS checkout_type FROM tracked_orders GROUP BY ALL) USING (order_id)
GROUP BY ALL
