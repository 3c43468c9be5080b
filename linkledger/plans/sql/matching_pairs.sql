-- Every pair of a tracked order row and a touch that matches it.
SELECT t.*, o.* EXCLUDE (site, visitor_id, deals),
       (epoch_us(track_time) - epoch_us(touch_time)) // 3600000000 AS hours
FROM tracked_orders o JOIN landing_touches t USING (visitor_id, site)
WHERE touch_time <= track_time
  AND list_contains(
      CASE kind WHEN 'DEAL' THEN deals WHEN 'L1' THEN [l1_id] WHEN 'L2' THEN [l2_id] WHEN 'L3' THEN [l3_id] END,
      target_id)
