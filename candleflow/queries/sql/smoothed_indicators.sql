WITH RECURSIVE bars AS MATERIALIZED (
  SELECT market, symbol, candle_begin_time, close, row_number() OVER series AS place,
    greatest(abs(high - low), abs(high - lag(close) OVER series), abs(low - lag(close) OVER series))
      AS true_range
  FROM {{sound_hours}}
  WINDOW series AS (PARTITION BY market, symbol ORDER BY candle_begin_time)
),
smoothed AS (
  SELECT market, symbol, candle_begin_time, place, close AS ema_24, close AS ema_168, true_range AS atr_24
  FROM bars WHERE place = 1
  UNION ALL
  SELECT b.market, b.symbol, b.candle_begin_time, b.place, (1 - 2 / 25) * ema_24 + 2 / 25 * close,
    (1 - 2 / 169) * ema_168 + 2 / 169 * close, (1 - 1 / 24) * atr_24 + 1 / 24 * true_range
  FROM smoothed s JOIN bars b ON s.market = b.market AND s.symbol = b.symbol AND s.place + 1 = b.place
)
SELECT * EXCLUDE (place) FROM smoothed
