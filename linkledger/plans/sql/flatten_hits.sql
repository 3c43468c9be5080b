WITH hits AS (
    SELECT * EXCLUDE (hits), unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_number
    FROM web_sessions
), clues AS (
    SELECT *,
           CASE hit.app_info.app_name WHEN 'Shop iOS' THEN 'iOS' WHEN 'Shop Android' THEN 'Android' END AS app,
           coalesce([d.dim_value FOR d IN hit.custom_dimensions IF d.dim_index = 1], []) AS devices
    FROM hits
)
SELECT full_visitor_id AS visitor_id, full_visitor_id || visit_start_time AS session_id,
       session_date AS event_date, site, business_unit, hit_number::INT AS hit_number,
       timezone(zone, timezone('UTC', epoch_ms(visit_start_time * 1000 + hit.hit_time))) AS local_time,
       hit.event_info.event_category AS event_category, hit.event_info.event_action AS event_action,
       hit.event_info.event_label AS event_label,
       CASE WHEN app IS NOT NULL THEN app
            WHEN devices IN (['desktop'], ['tablet'], ['UNKNOWN'], ['forced_desktop']) THEN 'Web Desktop'
            WHEN devices = ['mobile'] THEN 'Web Mobile' END AS platform,
       app IS NULL AND len(devices) > 1 AS ambiguous
FROM clues LEFT JOIN site_zones USING (site)
