WITH bars AS {{ordinary_hours}},
participants AS (
  SELECT bar.market, bar.symbol, bar.candle_begin_time, recent.close / early.close AS signal,
    later.avg_price_1m / bar.avg_price_1m AS growth
  FROM bars bar
  LEFT JOIN bars early ON early.market = bar.market AND early.symbol = bar.symbol
    AND early.candle_begin_time = bar.candle_begin_time - INTERVAL 25 HOUR
  LEFT JOIN bars recent ON recent.market = bar.market AND recent.symbol = bar.symbol
    AND recent.candle_begin_time = bar.candle_begin_time - INTERVAL 1 HOUR
  LEFT JOIN bars later ON later.market = bar.market AND later.symbol = bar.symbol
    AND later.candle_begin_time = bar.candle_begin_time + INTERVAL 24 HOUR
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY market, candle_begin_time ORDER BY signal, symbol) - 1 AS place,
    count(*) OVER (PARTITION BY market, candle_begin_time) AS size
  FROM participants WHERE signal + growth IS NOT NULL
)
SELECT market, candle_begin_time, (1 + 5 * place // size)::INT AS quintile, count(*) AS members,
  avg(signal) AS mean_signal, avg(growth) AS mean_growth
FROM numbered GROUP BY ALL
