WITH adds AS (
    SELECT visitor_id, site, event_label AS item_key, max(local_time) AS added_at
    FROM flatten_hits
    JOIN site_zones USING (site)
    JOIN settings ON event_date BETWEEN first_day AND last_day
    ANTI JOIN bot_visitors USING (visitor_id)
    WHERE business_unit = 'ML' AND event_category = 'CART' AND event_action = 'ADD'
      AND event_label IS NOT NULL AND local_time IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, t.event_label, t.touch_time
FROM adds a
ANTI JOIN clean_tracks c
    ON c.visitor_id = a.visitor_id AND c.site = a.site AND c.item_key = a.item_key AND track_time >= added_at
LEFT JOIN landing_touches t
    ON t.visitor_id = a.visitor_id AND t.site = a.site
   AND touch_time <= added_at AND touch_time > added_at - INTERVAL 169 HOURS
QUALIFY row_number() OVER (PARTITION BY a.visitor_id, a.site, a.item_key ORDER BY touch_time DESC, event_label) = 1
