WITH described AS (
    SELECT DISTINCT site, hit.app_info.app_name AS app_name,
           [d.dim_value FOR d IN hit.custom_dimensions IF d.dim_index = 1][1] AS device,
           session_date AS event_date, full_visitor_id AS visitor_id, full_visitor_id || visit_start_time AS session_id,
           hit.event_info.event_label AS event_label,
           timezone(zone, timezone('UTC', epoch_ms(visit_start_time * 1000 + hit.hit_time))) AS touch_time
    FROM (SELECT *, unnest(hits) AS hit FROM web_sessions)
    JOIN site_zones USING (site)
    JOIN settings ON session_date BETWEEN first_day AND last_day
    WHERE business_unit = 'ML' AND contains(hit.event_info.event_action, action_token)
      AND contains(hit.event_info.event_category, 'LANDINGS')
      AND regexp_matches(hit.event_info.event_label, 'DEAL|_L[123]=')
      AND coalesce(app_name, '') NOT IN ('Shop iOS', 'Shop Android')
      AND coalesce(device, '') NOT IN ('desktop', 'tablet', 'UNKNOWN', 'forced_desktop', 'mobile')
), taken AS (
    SELECT DISTINCT site, app_name, device, order_id
    FROM described
    JOIN last_touch USING (site, event_date, visitor_id, session_id, event_label, touch_time)
    ANTI JOIN single_credit_orders USING (order_id)
    WHERE platform IS NULL AND hours <= 168
), both_sides AS (
    SELECT site, app_name, device, visitor_id FROM described
    UNION ALL BY NAME
    SELECT taken.*, value_usd FROM taken JOIN order_values USING (order_id)
)
SELECT site, app_name, device, count(visitor_id) AS clicks, count(DISTINCT visitor_id) AS visitors,
       count(order_id) AS orders_taken, coalesce(sum(value_usd), 0) AS usd_taken
FROM both_sides
GROUP BY ALL
