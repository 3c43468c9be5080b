WITH buyers AS (
    SELECT buyer_id, v.site, date_trunc('week', order_date)::DATE AS cohort_week, coalesce(kind, 'none') AS won_by,
           order_date AS first_date
    FROM order_values v LEFT JOIN single_credit_orders USING (order_id)
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY order_date, order_id) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY site, cohort_week, won_by) AS cohort_buyers FROM buyers
)
SELECT b.site, cohort_week, won_by, ((order_date - first_date) // 7)::INT AS week_number, cohort_buyers,
       count(DISTINCT buyer_id) AS active_buyers, count(*) AS order_count, sum(value_usd) AS value_usd,
       active_buyers / cohort_buyers AS retention
FROM sized b JOIN order_values USING (buyer_id)
GROUP BY b.site, cohort_week, won_by, week_number, cohort_buyers
