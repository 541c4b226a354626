-- The label of every bar in path_bars for every pair in path_pairs.
SELECT *, least(up, down) AS touch_offset,
  CASE WHEN up = down THEN 2 WHEN least(up, down) = up THEN 1 WHEN down IS NOT NULL THEN -1 ELSE 0 END
    AS label
FROM (
  SELECT market, symbol, candle_begin_time, horizon, entry, provisional, profit, loss,
    min(step) FILTER (high > entry * (1 + profit)) AS up,
    min(step) FILTER (low < entry * (1 + loss)) AS down,
    max(high) FILTER (step = horizon) AS horizon_price, max(point_time) AS horizon_time
  FROM {{path_points}}, path_pairs
  GROUP BY ALL
)
