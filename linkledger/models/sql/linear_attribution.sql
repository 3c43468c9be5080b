SELECT site, event_label, sum(linear_share) AS order_credit, sum(linear_share * value_usd) AS value_credit
FROM touch_shares
WHERE linear_share > 0
GROUP BY ALL
