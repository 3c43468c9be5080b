WITH links AS (
    SELECT site, event_label, sum(total_events)::BIGINT AS sessions, sum(tgmv_168) AS tgmv
    FROM daily_attribution_report GROUP BY site, event_label HAVING tgmv > 0
)
SELECT site, event_label, (rank() OVER (PARTITION BY site ORDER BY tgmv DESC))::INT AS link_rank, sessions, tgmv,
       tgmv::DOUBLE / (sum(tgmv) OVER (PARTITION BY site))::DOUBLE AS site_share,
       tgmv::DOUBLE / sessions AS value_per_session
FROM links
QUALIFY link_rank <= 10
