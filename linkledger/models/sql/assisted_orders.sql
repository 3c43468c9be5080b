SELECT site, event_label, count(*) FILTER (closes) AS closed_orders,
       count(*) FILTER (NOT closes) AS assisted_orders,
       sum(if(closes, value_usd, 0)) AS closed_usd, sum(if(closes, 0, value_usd)) AS assisted_usd
FROM (SELECT site, event_label, order_id, value_usd, bool_or(is_last) AS closes FROM touch_shares GROUP BY ALL)
GROUP BY ALL
