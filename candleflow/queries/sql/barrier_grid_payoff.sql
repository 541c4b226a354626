WITH path_pairs AS {{barrier_pairs}}
SELECT market, symbol, date_trunc('month', candle_begin_time)::DATE AS month, profit, loss,
  count(*) AS trades,
  count(*) FILTER (label = 1) AS profit_first, count(*) FILTER (label = -1) AS loss_first,
  count(*) FILTER (label = 2) AS same_bar, count(*) FILTER (label = 0) AS neither,
  avg(growth) AS mean_growth, avg(held_hours) AS mean_hours
FROM {{pair_trades}} GROUP BY ALL
