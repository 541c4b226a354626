SELECT market, symbol, epoch_ms(open_time) AS candle_begin_time,
  open, high, low, close, volume, quote_volume, trade_num,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, file_name, line_no
FROM {{finite_rows}}
WHERE is_usable
QUALIFY row_number() OVER (
  PARTITION BY market, symbol, open_time
  ORDER BY regexp_matches(file_name, '-\d{4}-\d\d-\d\d\.csv$') DESC, file_name DESC, line_no DESC
) = 1
