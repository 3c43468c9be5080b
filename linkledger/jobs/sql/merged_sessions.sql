-- The session table after the export was merged into it.
WITH latest AS (
    SELECT * EXCLUDE (line_id, status) FROM exported_sessions WHERE status = 'loaded'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY full_visitor_id, visit_start_time, session_date)
)
SELECT *, 'kept' AS origin FROM web_sessions ANTI JOIN latest USING (full_visitor_id, visit_start_time, session_date)
UNION ALL
SELECT *, 'replaced' FROM latest SEMI JOIN web_sessions USING (full_visitor_id, visit_start_time, session_date)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN web_sessions USING (full_visitor_id, visit_start_time, session_date)
