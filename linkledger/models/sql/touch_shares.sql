-- Every order's matching touches of the week before, with the share that each model gives them.
WITH marked AS (
    SELECT order_id, t.site, event_label, value_usd,
           touch_time = min(touch_time) OVER (PARTITION BY order_id) AS is_first,
           touch_time = max(touch_time) OVER (PARTITION BY order_id) AS is_last,
           pow(0.5, (epoch_us(track_time) - epoch_us(touch_time)) / 86400e6) AS weight
    FROM matching_touches t JOIN order_values USING (order_id)
    WHERE hours <= 168
), shares AS (
    SELECT *, is_first::INT / sum(is_first::INT) OVER same_order AS first_share,
           is_last::INT / sum(is_last::INT) OVER same_order AS last_share,
           1 / count(*) OVER same_order AS linear_share,
           weight / sum(weight) OVER same_order AS decay_share,
           count(*) FILTER (NOT is_first AND NOT is_last) OVER same_order AS middle
    FROM marked
    WINDOW same_order AS (PARTITION BY order_id)
)
SELECT *, CASE WHEN middle = 0 THEN 0.5 * (first_share + last_share)
               WHEN is_first OR is_last THEN 0.4 * (first_share + last_share)
               ELSE 0.2 / middle END AS position_share
FROM shares
