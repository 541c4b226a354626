WITH path_pairs AS {{barrier_pairs}},
daily AS (
  SELECT market, candle_begin_time::DATE AS day, profit, loss, count(*) AS trades, sum(growth) AS total
  FROM {{pair_trades}} GROUP BY ALL
),
scored AS (
  SELECT market, today.day, profit, loss, sum(past.trades)::BIGINT AS past_trades,
    sum(past.total) / sum(past.trades) AS past_growth,
    today.trades, today.total / today.trades AS mean_growth
  FROM daily today JOIN daily past USING (market, profit, loss)
  WHERE today.day - past.day BETWEEN 2 AND 8
  GROUP BY ALL
)
SELECT * FROM scored
QUALIFY row_number() OVER (PARTITION BY market, day ORDER BY round(past_growth, 9) DESC, profit, loss DESC) = 1
