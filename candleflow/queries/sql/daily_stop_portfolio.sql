WITH path_pairs AS (SELECT 0.05::DOUBLE AS profit, -0.05::DOUBLE AS loss),
days AS (
  SELECT market, day, count(*) AS positions, avg(growth) AS stop_growth,
    avg(horizon_price / entry) AS hold_growth
  FROM {{pair_trades}} JOIN {{liquidity_ranking}} USING (market, symbol)
  WHERE candle_begin_time = day::TIMESTAMP
  GROUP BY ALL
)
SELECT *, product(stop_growth) OVER so_far AS stop_equity, product(hold_growth) OVER so_far AS hold_equity
FROM days WINDOW so_far AS (PARTITION BY market ORDER BY day)
