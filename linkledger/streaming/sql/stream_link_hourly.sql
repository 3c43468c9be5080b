SELECT site, event_label, date_trunc('hour', hit_at) AS hour_start, count(*) AS hit_count,
       count(DISTINCT full_visitor_id) AS visitors,
       count(*) FILTER (received_at > hit_at + INTERVAL 1 HOUR) AS late_hits
FROM (SELECT DISTINCT * FROM hit_feed) JOIN site_zones USING (site)
WHERE hit_at IS NOT NULL AND business_unit = 'ML' AND contains(event_action, 'SUPERMERCADO')
  AND contains(event_category, 'LANDINGS') AND regexp_matches(event_label, 'DEAL|_L[123]=')
GROUP BY ALL
