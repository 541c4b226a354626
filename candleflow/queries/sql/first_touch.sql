WITH path_bars AS (SELECT *, 24 AS horizon FROM {{stored_hours}})
SELECT market, symbol, candle_begin_time,
  min(step) FILTER (high > entry * (1 + 2 / 100)) AS up_2,
  min(step) FILTER (high > entry * (1 + 5 / 100)) AS up_5,
  min(step) FILTER (high > entry * (1 + 8 / 100)) AS up_8,
  min(step) FILTER (high > entry * (1 + 10 / 100)) AS up_10,
  min(step) FILTER (high > entry * (1 + 12 / 100)) AS up_12,
  min(step) FILTER (high > entry * (1 + 15 / 100)) AS up_15,
  min(step) FILTER (high > entry * (1 + 20 / 100)) AS up_20,
  min(step) FILTER (high > entry * (1 + 30 / 100)) AS up_30,
  min(step) FILTER (high > entry * (1 + 50 / 100)) AS up_50,
  min(step) FILTER (high > entry * (1 + 10000 / 100)) AS up_10000,
  min(step) FILTER (low < entry * (1 - 2 / 100)) AS down_2,
  min(step) FILTER (low < entry * (1 - 5 / 100)) AS down_5,
  min(step) FILTER (low < entry * (1 - 8 / 100)) AS down_8,
  min(step) FILTER (low < entry * (1 - 10 / 100)) AS down_10,
  min(step) FILTER (low < entry * (1 - 12 / 100)) AS down_12,
  min(step) FILTER (low < entry * (1 - 15 / 100)) AS down_15,
  min(step) FILTER (low < entry * (1 - 20 / 100)) AS down_20,
  min(step) FILTER (low < entry * (1 - 30 / 100)) AS down_30,
  min(step) FILTER (low < entry * (1 - 50 / 100)) AS down_50,
  min(step) FILTER (low < entry * (1 - 100 / 100)) AS down_100
FROM {{path_points}} GROUP BY ALL
