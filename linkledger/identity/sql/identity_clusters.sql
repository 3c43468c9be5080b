WITH RECURSIVE ties AS (
    SELECT * FROM (SELECT DISTINCT visitor_id, buyer_id FROM tracked_orders)
    WHERE visitor_id IS NOT NULL AND buyer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY visitor_id) <= 20
), reachable AS (
    SELECT visitor_id, buyer_id FROM ties
    UNION
    SELECT r.visitor_id, onward.buyer_id
    FROM reachable r JOIN ties back USING (buyer_id) JOIN ties onward ON onward.visitor_id = back.visitor_id
)
SELECT visitor_id, min(buyer_id) AS cluster_id,
       count(*) OVER (PARTITION BY min(buyer_id)) AS cluster_visitors, count(*) AS cluster_buyers
FROM reachable
GROUP BY visitor_id
