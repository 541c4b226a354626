-- A trade for every bar with a complete path and every pair in path_pairs.
WITH path_bars AS (SELECT *, 24 AS horizon FROM {{sound_hours}})
SELECT *, coalesce(touch_offset, 24) AS held_hours,
  CASE label WHEN 1 THEN 1 + profit WHEN 0 THEN horizon_price / entry ELSE 1 + loss END AS growth
FROM {{pair_labels}}
WHERE NOT provisional AND horizon_time = candle_begin_time + INTERVAL 24 HOUR
