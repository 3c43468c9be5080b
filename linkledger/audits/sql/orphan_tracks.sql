WITH orphans AS (
    SELECT * FROM clean_tracks ANTI JOIN order_transactions USING (site, transaction_id, item_key, quantity)
)
SELECT *, 'no_transaction' AS reason FROM orphans ANTI JOIN order_transactions USING (site, transaction_id)
UNION ALL
SELECT *, 'no_item' FROM orphans
SEMI JOIN order_transactions a USING (site, transaction_id)
ANTI JOIN order_transactions b USING (site, transaction_id, item_key)
UNION ALL
SELECT *, 'quantity' FROM orphans SEMI JOIN order_transactions USING (site, transaction_id, item_key)
