WITH path_bars AS (SELECT *, 24 AS horizon FROM {{sound_hours}})
SELECT market, symbol, candle_begin_time, arg_max(high, step) AS horizon_price,
  max(high / entry) AS best_ratio, first(step ORDER BY high DESC, step) AS best_offset,
  min(low / entry) AS worst_ratio, first(step ORDER BY low, step) AS worst_offset, provisional
FROM {{path_points}} GROUP BY ALL
