SELECT * EXCLUDE (hits, origin), coalesce(len(hits), 0)::INT AS hit_count, origin FROM merged_sessions
