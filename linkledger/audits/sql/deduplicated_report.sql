WITH credits AS (
    SELECT s.* EXCLUDE (transaction_id, value_usd), w.transaction_id, buyer_id, item_key,
           if(row_number() OVER (PARTITION BY order_id) = 1, s.value_usd, 0) AS value_usd
    FROM single_credit_orders s
    JOIN last_touch w USING (order_id, event_date, session_id, touch_time, site, visitor_id, event_label, platform)
)
SELECT event_label, platform, site, event_date, count(DISTINCT session_id) AS total_events,
       count(DISTINCT transaction_id) FILTER (hours <= 24) AS total_transactions_24,
       count(DISTINCT buyer_id) FILTER (hours <= 24) AS total_buyers_24,
       count(DISTINCT item_key) FILTER (hours <= 24) AS total_items_24,
       sum(if(hours <= 24, value_usd, 0)) AS tgmv_24,
       count(DISTINCT transaction_id) FILTER (hours <= 48) AS total_transactions_48,
       count(DISTINCT buyer_id) FILTER (hours <= 48) AS total_buyers_48,
       count(DISTINCT item_key) FILTER (hours <= 48) AS total_items_48,
       sum(if(hours <= 48, value_usd, 0)) AS tgmv_48,
       count(DISTINCT transaction_id) FILTER (hours <= 72) AS total_transactions_72,
       count(DISTINCT buyer_id) FILTER (hours <= 72) AS total_buyers_72,
       count(DISTINCT item_key) FILTER (hours <= 72) AS total_items_72,
       sum(if(hours <= 72, value_usd, 0)) AS tgmv_72,
       count(DISTINCT transaction_id) FILTER (hours <= 168) AS total_transactions_168,
       count(DISTINCT buyer_id) FILTER (hours <= 168) AS total_buyers_168,
       count(DISTINCT item_key) FILTER (hours <= 168) AS total_items_168,
       sum(if(hours <= 168, value_usd, 0)) AS tgmv_168
FROM landing_touches
LEFT JOIN credits USING (event_date, session_id, touch_time, site, visitor_id, event_label, platform)
GROUP BY ALL
