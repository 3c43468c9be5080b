SELECT DISTINCT track_date, site, full_visitor_id AS visitor_id, session_id AS track_session_id, track_time,
       transaction_id, checkout_type, product_quantity AS quantity, product_revenue AS revenue_micros,
       regexp_replace(upper(item_id), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS item_key
FROM purchase_tracks
JOIN site_zones USING (site)
JOIN settings ON track_date BETWEEN first_day AND last_day
WHERE business_unit = 'ML'
