WITH lines AS (
    SELECT DISTINCT order_id, site, order_date, item_key, quantity, unit_price, revenue,
           quantity * unit_price AS amount, amount IS NOT NULL AND revenue IS NOT NULL AS comparable
    FROM tracked_orders
)
SELECT site, order_date, count(*) AS line_count, count(*) FILTER (comparable) AS comparable_lines,
       count(*) FILTER (abs(revenue - amount) > 0.01) AS differing_lines,
       coalesce(sum(amount) FILTER (comparable), 0) AS booked,
       coalesce(sum(revenue) FILTER (comparable), 0) AS tracked, tracked - booked AS gap
FROM lines
GROUP BY site, order_date
