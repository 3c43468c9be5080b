SELECT site, event_label, sum(first_share) AS order_credit, sum(first_share * value_usd) AS value_credit
FROM touch_shares
WHERE first_share > 0
GROUP BY ALL
