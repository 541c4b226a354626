WITH path_pairs AS (SELECT 0.05::DOUBLE AS profit, -0.05::DOUBLE AS loss)
SELECT market, symbol, candle_begin_time, entry, label,
  candle_begin_time + to_hours(held_hours) AS exit_time, growth
FROM {{pair_trades}}
