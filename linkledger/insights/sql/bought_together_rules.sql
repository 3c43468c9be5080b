WITH RECURSIVE held AS (
    SELECT DISTINCT site, transaction_id, l3_id FROM order_transactions WHERE l3_id IS NOT NULL
), subsets AS (
    SELECT site, transaction_id, [l3_id] AS ids FROM held
    UNION ALL
    SELECT site, transaction_id, list_append(ids, l3_id)
    FROM subsets JOIN held USING (site, transaction_id)
    WHERE l3_id > ids[-1]
), counts AS (
    SELECT site, ids, count(*) AS n FROM subsets GROUP BY ALL
), sizes AS (
    SELECT site, count(DISTINCT transaction_id) AS total FROM held GROUP BY site
), members AS (
    SELECT *, unnest(ids) AS l3_id FROM counts JOIN sizes USING (site) WHERE len(ids) > 1 AND n >= 2 AND n * 1000 >= total
)
SELECT m.site, array_to_string(given.ids, ',') AS given_ids, l3_id, m.n AS baskets, m.n / given.n AS confidence,
       m.n / given.n / (alone.n / total) AS lift
FROM (SELECT *, [id FOR id IN ids IF id != l3_id] AS rest FROM members) m
JOIN counts given ON given.site = m.site AND given.ids = rest
JOIN counts alone ON alone.site = m.site AND alone.ids = [l3_id]
