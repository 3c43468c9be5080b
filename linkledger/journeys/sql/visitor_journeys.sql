WITH assigned AS (
    SELECT t.*, (SELECT min(track_time) FROM tracked_orders o
                 WHERE o.visitor_id = t.visitor_id AND o.site = t.site AND track_time >= touch_time
                ) AS purchase_time
    FROM landing_touches t
    WHERE touch_time IS NOT NULL
), listed AS (
    SELECT visitor_id, site, purchase_time, list(event_label ORDER BY touch_time, event_label) AS clicked,
           count(*) AS touches, min(touch_time) AS start_time
    FROM assigned
    GROUP BY ALL
)
SELECT visitor_id, site,
       (row_number() OVER (PARTITION BY visitor_id, site ORDER BY start_time))::INT AS journey_number,
       [link FOR link, place IN clicked IF place = 1 OR link != clicked[place - 1]] AS path,
       touches, start_time, purchase_time, purchase_time IS NOT NULL AS converted
FROM listed
