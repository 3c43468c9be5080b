WITH settings AS (
    SELECT DATE '2018-11-02' AS first_day, DATE '2018-11-15' AS last_day,
           'HOGAR' AS action_token, false AS supermarket_only
), site_zones(site, zone) AS (
    VALUES ('MLB', 'America/Sao_Paulo'), ('MLM', 'America/Mexico_City'), ('MLC', 'America/Santiago')
)
SELECT event_label, platform, site, event_date, count(DISTINCT session_id) AS total_events,
       count(DISTINCT transaction_id) FILTER (hours <= 1) AS total_transactions_1,
       count(DISTINCT buyer_id) FILTER (hours <= 1) AS total_buyers_1,
       count(DISTINCT item_key) FILTER (hours <= 1) AS total_items_1,
       sum(if(hours <= 1, value_usd, 0)) AS tgmv_1,
       count(DISTINCT transaction_id) FILTER (hours <= 12) AS total_transactions_12,
       count(DISTINCT buyer_id) FILTER (hours <= 12) AS total_buyers_12,
       count(DISTINCT item_key) FILTER (hours <= 12) AS total_items_12,
       sum(if(hours <= 12, value_usd, 0)) AS tgmv_12,
       count(DISTINCT transaction_id) FILTER (hours <= 96) AS total_transactions_96,
       count(DISTINCT buyer_id) FILTER (hours <= 96) AS total_buyers_96,
       count(DISTINCT item_key) FILTER (hours <= 96) AS total_items_96,
       sum(if(hours <= 96, value_usd, 0)) AS tgmv_96
FROM ({credited_touches})
GROUP BY ALL
