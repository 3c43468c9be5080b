SELECT site, event_label, sum(decay_share) AS order_credit, sum(decay_share * value_usd) AS value_credit
FROM touch_shares
WHERE decay_share > 0
GROUP BY ALL
