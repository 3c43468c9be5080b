SELECT site,
       (row_number() OVER (PARTITION BY site ORDER BY conversions DESC, journeys, path))::INT AS path_rank,
       path, journeys, conversions, conversions / journeys AS conversion_rate
FROM (
    SELECT site, path, count(*) AS journeys, count(purchase_time) AS conversions
    FROM visitor_journeys
    GROUP BY ALL
)
WHERE conversions > 0
QUALIFY path_rank <= 20
