SELECT site, event_label, day AS event_date,
       count(DISTINCT visitor_id) FILTER (t.event_date = day) AS day_visitors,
       count(DISTINCT visitor_id) FILTER (t.event_date > day - 7) AS week_visitors,
       count(DISTINCT visitor_id) AS total_visitors
FROM landing_touches t
JOIN (SELECT range::DATE AS day FROM range(DATE '2018-10-22', DATE '2018-11-16', INTERVAL 1 DAY))
  ON t.event_date <= day
GROUP BY site, event_label, day
HAVING week_visitors > 0
