SELECT * EXCLUDE (hits), if(status = 'loaded', coalesce(len(hits), 0), NULL)::INT AS hit_count
FROM exported_sessions
