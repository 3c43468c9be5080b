WITH dated AS (
    SELECT DISTINCT ord_order_id AS order_id
    FROM shop_orders JOIN settings ON ord_created_dt BETWEEN first_day AND last_day
), seen AS (
    SELECT order_id FROM order_transactions SEMI JOIN clean_tracks USING (site, transaction_id)
), won AS (
    SELECT order_id, max(hours) AS hours, count(platform) AS platforms FROM last_touch GROUP BY ALL
)
SELECT order_id,
       CASE WHEN line_count IS NULL THEN 'filtered'
            WHEN order_id NOT IN (FROM seen) THEN 'untracked'
            WHEN order_id NOT IN (SELECT order_id FROM tracked_orders) THEN 'mismatch'
            WHEN hours IS NULL THEN 'no_touch'
            WHEN hours > 168 THEN 'too_old'
            WHEN platforms = 0 THEN 'no_platform'
            ELSE 'credited' END AS status,
       value_usd
FROM dated LEFT JOIN order_values USING (order_id) LEFT JOIN won USING (order_id)
