SELECT DISTINCT event_date, session_id, local_time AS touch_time, site, visitor_id, event_label, platform,
       kind, target_text, target_id
FROM flatten_hits
JOIN label_targets USING (event_label)
JOIN site_zones USING (site)
JOIN settings ON event_date BETWEEN first_day AND last_day
WHERE business_unit = 'ML' AND contains(event_action, action_token) AND contains(event_category, 'LANDINGS')
  AND regexp_matches(event_label, 'DEAL|_L[123]=')
