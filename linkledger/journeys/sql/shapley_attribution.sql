WITH kinds(kind) AS (VALUES ('DEAL'), ('L1'), ('L2'), ('L3')),
mixes AS (
    SELECT site, visitor_id, journey_number, converted, list(DISTINCT kind) AS mix
    FROM (SELECT *, unnest(path) AS event_label FROM visitor_journeys)
    JOIN label_targets USING (event_label)
    JOIN kinds USING (kind)
    GROUP BY ALL
), additions AS (
    SELECT [a.kind, b.kind, c.kind, d.kind] AS queue, place
    FROM kinds a, kinds b, kinds c, kinds d, range(1, 5) places(place)
    WHERE len(list_distinct(queue)) = 4
), gains AS (
    SELECT site, queue, queue[place] AS kind, count(*) FILTER (list_contains(mix, queue[place])) AS journeys,
           coalesce(avg(converted::INT) FILTER (list_has_all(queue[:place], mix)), 0)
           - coalesce(avg(converted::INT) FILTER (list_has_all(queue[:place - 1], mix)), 0) AS gain
    FROM mixes, additions
    GROUP BY ALL
)
SELECT site, kind, journeys, if(abs(avg(gain)) < 1e-12, 0, avg(gain)) AS shapley_value
FROM gains
GROUP BY ALL
