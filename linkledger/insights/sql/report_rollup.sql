SELECT CASE WHEN grouping(event_date) = 0 THEN 'day' WHEN grouping(platform) = 0 THEN 'platform'
            WHEN grouping(event_label) = 0 THEN 'link' WHEN grouping(site) = 0 THEN 'site'
            ELSE 'total' END AS level,
       event_label, platform, site, event_date, count(DISTINCT session_id) AS total_events,
       count(DISTINCT transaction_id) FILTER (hours <= 24) AS total_transactions_24,
       count(DISTINCT buyer_id) FILTER (hours <= 24) AS total_buyers_24,
       count(DISTINCT item_key) FILTER (hours <= 24) AS total_items_24,
       coalesce(sum(value_usd) FILTER (hours <= 24), 0) AS tgmv_24,
       count(DISTINCT transaction_id) FILTER (hours <= 168) AS total_transactions_168,
       count(DISTINCT buyer_id) FILTER (hours <= 168) AS total_buyers_168,
       count(DISTINCT item_key) FILTER (hours <= 168) AS total_items_168,
       coalesce(sum(value_usd) FILTER (hours <= 168), 0) AS tgmv_168
FROM credited_touches
GROUP BY GROUPING SETS ((site, platform, event_date), (site, platform), (site, event_label), (site), ())
