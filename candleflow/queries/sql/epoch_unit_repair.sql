SELECT DISTINCT market, file_name, line_no, symbol,
  CASE WHEN open_time < 1893456000 THEN 's' ELSE 'us' END AS unit,
  make_timestamp(CASE WHEN open_time < 1893456000 THEN open_time * 1000000 ELSE open_time END)
    AS candle_begin_time,
  open, high, low, close, volume, quote_volume, trade_num,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM {{finite_rows}}
WHERE open_time BETWEEN 1483228800 AND 1893455999 OR open_time BETWEEN 1483228800000000 AND 1893455999999999
