WITH path_bars AS (SELECT *, 24 AS horizon FROM {{stored_hours}}), path_pairs AS {{barrier_pairs}}
SELECT market, symbol, candle_begin_time,
  string_agg(label, ',' ORDER BY profit, loss DESC) AS grid_labels, provisional
FROM {{pair_labels}} GROUP BY ALL
