SELECT order_id, count(*) AS credit_rows,
       count(DISTINCT (event_date, session_id, touch_time, c.site, visitor_id, event_label, platform)) AS touches,
       count(DISTINCT event_label) AS links, coalesce(sum(c.value_usd), 0) AS reported_usd,
       v.value_usd AS true_usd, reported_usd - true_usd AS excess_usd
FROM credited_touches c JOIN order_values v USING (order_id)
WHERE hours <= 168
GROUP BY order_id, v.value_usd
HAVING count(*) > 1
