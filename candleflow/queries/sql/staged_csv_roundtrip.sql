SELECT market, symbol, make_timestamp(epoch_us(staged_at)) AS staged_at,
  make_timestamp(epoch_us(candle_begin_time)) AS candle_begin_time,
  open, high, low, close, volume, quote_volume, trade_num,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, avg_price_1m, avg_price_5m,
  stop_3_3, stop_3_6
FROM staged_bars
