-- The pinned run. A statement shadows this row to describe another run.
SELECT DATE '2018-10-22' AS first_day, DATE '2018-11-15' AS last_day,
       'SUPERMERCADO' AS action_token, true AS supermarket_only
