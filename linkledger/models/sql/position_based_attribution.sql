SELECT site, event_label, sum(position_share) AS order_credit, sum(position_share * value_usd) AS value_credit
FROM touch_shares
WHERE position_share > 0
GROUP BY ALL
