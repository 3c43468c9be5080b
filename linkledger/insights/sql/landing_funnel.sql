WITH starts AS (
    SELECT site, event_label, session_id, min(touch_time) AS start_time
    FROM landing_touches WHERE touch_time IS NOT NULL GROUP BY ALL
), views AS (
    SELECT s.*, min(local_time) FILTER (event_category = 'PRODUCT' AND local_time > start_time) AS view_time
    FROM starts s JOIN flatten_hits USING (site, session_id) GROUP BY ALL
), carts AS (
    SELECT s.*, min(local_time) FILTER (event_category = 'CART' AND local_time > view_time) AS cart_time
    FROM views s JOIN flatten_hits USING (site, session_id) GROUP BY ALL
), checkouts AS (
    SELECT s.*, min(local_time) FILTER (event_category = 'CHECKOUT' AND local_time > cart_time) AS checkout_time
    FROM carts s JOIN flatten_hits USING (site, session_id) GROUP BY ALL
), purchases AS (
    SELECT s.*, bool_or(track_time >= checkout_time) AS bought
    FROM checkouts s LEFT JOIN clean_tracks t ON t.site = s.site AND track_session_id = session_id GROUP BY ALL
)
SELECT site, event_label, count(*) AS sessions, count(view_time) AS viewed, count(cart_time) AS carted,
       count(checkout_time) AS checked_out, count(*) FILTER (bought) AS purchased
FROM purchases
GROUP BY ALL
