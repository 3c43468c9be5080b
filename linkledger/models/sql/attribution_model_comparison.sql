SELECT site, event_label, sum(last_share * value_usd) AS last_usd, sum(first_share * value_usd) AS first_usd,
       sum(linear_share * value_usd) AS linear_usd, sum(decay_share * value_usd) AS decay_usd,
       sum(position_share * value_usd) AS position_usd
FROM touch_shares
GROUP BY ALL
