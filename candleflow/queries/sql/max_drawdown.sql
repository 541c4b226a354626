WITH bars AS (SELECT *, max(close) OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) AS peak FROM {{sound_hours}}),
troughs AS (
  SELECT market, symbol, peak AS peak_close, candle_begin_time AS trough_time, close / peak AS trough_ratio
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY market, symbol ORDER BY close / peak, candle_begin_time) = 1
)
SELECT market, symbol, min(candle_begin_time) FILTER (close = peak_close) AS peak_time, peak_close,
  trough_time, trough_ratio,
  min(candle_begin_time) FILTER (trough_ratio < 1 AND candle_begin_time > trough_time AND close >= peak_close)
    AS recovery_time
FROM troughs JOIN bars USING (market, symbol) GROUP BY ALL
