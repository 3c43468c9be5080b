WITH web_sessions AS (FROM web_sessions ANTI JOIN bot_visitors ON full_visitor_id = visitor_id),
     purchase_tracks AS (FROM purchase_tracks ANTI JOIN bot_visitors ON full_visitor_id = visitor_id)
SELECT * FROM ({daily_attribution_report})
