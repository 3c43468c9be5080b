WITH visits AS (
    SELECT full_visitor_id AS visitor_id, max(coalesce(len(hits), 0)) AS hits
    FROM web_sessions GROUP BY full_visitor_id, visit_start_time
)
SELECT visitor_id, count(*) AS sessions,
       (SELECT count(DISTINCT session_date) FROM web_sessions WHERE full_visitor_id = visitor_id) AS active_days,
       sum(hits)::BIGINT AS hit_count,
       (SELECT count(DISTINCT transaction_id) FROM purchase_tracks WHERE full_visitor_id = visitor_id)
           AS transactions,
       count(*) / (SELECT count(*) FROM visits) AS session_share
FROM visits
GROUP BY visitor_id
HAVING count(*) > 50
