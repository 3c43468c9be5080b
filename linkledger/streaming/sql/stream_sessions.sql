WITH hits AS (
    SELECT *, hit_at - lag(hit_at) OVER (PARTITION BY full_visitor_id ORDER BY hit_at) AS pause
    FROM (SELECT DISTINCT * FROM hit_feed WHERE full_visitor_id IS NOT NULL AND hit_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY full_visitor_id ORDER BY hit_at)
        AS session_number
    FROM hits
)
SELECT full_visitor_id AS visitor_id, min(hit_at) AS start_at, max(hit_at) AS end_at, count(*) AS hit_count,
       count(*) FILTER (contains(event_category, 'LANDINGS') AND contains(event_action, 'SUPERMERCADO'))
           AS landing_hits
FROM numbered
GROUP BY full_visitor_id, session_number
