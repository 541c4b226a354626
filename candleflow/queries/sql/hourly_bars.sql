SELECT market, symbol, date_trunc('hour', t) AS candle_begin_time,
  arg_min(open, t) AS open, max(high) AS high, min(low) AS low, arg_max(close, t) AS close,
  sum(volume) AS volume, sum(quote_volume) AS quote_volume, sum(trade_num)::BIGINT AS trade_num,
  sum(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
  sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume,
  arg_min(avg_price_1m, t) AS avg_price_1m, arg_min(avg_price_5m, t) AS avg_price_5m
FROM (SELECT * RENAME (candle_begin_time AS t) FROM {{priced_minutes}})
GROUP BY ALL
