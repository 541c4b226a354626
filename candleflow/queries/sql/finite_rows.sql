-- Delivered rows with bar column names, dashed symbols and nulls for non-finite numbers.
SELECT market, regexp_replace(symbol, 'USDT$', '-USDT') AS symbol, file_name, line_no,
  open_time, close_time,
  coalesce(open_time >= 1483228800000 AND open_time < 1893456000000 AND open_time % 60000 = 0, false)
    AS is_usable,
  CASE WHEN isfinite(open) THEN open END AS open,
  CASE WHEN isfinite(high) THEN high END AS high,
  CASE WHEN isfinite(low) THEN low END AS low,
  CASE WHEN isfinite(close) THEN close END AS close,
  CASE WHEN isfinite(volume) THEN volume END AS volume,
  CASE WHEN isfinite(quote_volume) THEN quote_volume END AS quote_volume,
  "count" AS trade_num,
  CASE WHEN isfinite(taker_buy_volume) THEN taker_buy_volume END AS taker_buy_base_asset_volume,
  CASE WHEN isfinite(taker_buy_quote_volume) THEN taker_buy_quote_volume END
    AS taker_buy_quote_asset_volume
FROM minute_rows
