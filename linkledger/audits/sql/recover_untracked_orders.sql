WITH known_ids AS (
    SELECT ord_order_id::VARCHAR AS id FROM shop_orders UNION SELECT pck_pack_purchase_id::VARCHAR FROM cart_packs
), leftovers AS (
    SELECT *, row_number() OVER () AS leftover, EXISTS (SELECT 1 FROM known_ids WHERE id = transaction_id) AS known
    FROM orphan_tracks
    WHERE visitor_id IS NOT NULL AND track_time IS NOT NULL
), fits AS (
    SELECT l.order_id, t.visitor_id, t.track_time, l.transaction_id = t.transaction_id AS by_transaction,
           count(DISTINCT l.order_id) OVER (PARTITION BY leftover) AS claimants
    FROM (SELECT * FROM order_transactions ANTI JOIN tracked_orders USING (order_id)) l
    JOIN leftovers t USING (site, item_key)
    WHERE l.transaction_id = t.transaction_id
       OR NOT known AND track_date = order_date AND l.quantity = t.quantity
          AND revenue_micros = l.quantity * (unit_price * 1000000)::HUGEINT
), recovered AS (
    SELECT order_id, min(visitor_id) AS visitor, max(track_time) AS track_time,
           if(bool_or(by_transaction), 'transaction', 'amount') AS evidence
    FROM fits
    GROUP BY order_id
    HAVING count(DISTINCT visitor_id) = 1 AND max(claimants) = 1
)
SELECT order_id, visitor AS visitor_id, track_time, evidence, value_usd
FROM recovered JOIN order_values USING (order_id)
