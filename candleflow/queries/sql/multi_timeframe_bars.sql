SELECT market, symbol, width_minutes, shift_minutes,
  t - to_minutes((epoch_ms(t) // 60000 - shift_minutes) % width_minutes) AS candle_begin_time,
  arg_min(open, t) AS open, max(high) AS high, min(low) AS low, arg_max(close, t) AS close,
  sum(volume) AS volume, sum(quote_volume) AS quote_volume, sum(trade_num)::BIGINT AS trade_num,
  sum(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
  sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume,
  arg_min(avg_price_1m, t) AS avg_price_1m, arg_min(avg_price_5m, t) AS avg_price_5m,
  count(*) FILTER (NOT is_filled) AS real_minutes
FROM (
  SELECT * RENAME (candle_begin_time AS t),
    unnest([5, 15, 60, 240, 1440]) AS width_minutes, unnest([0, 0, 30, 0, 0]) AS shift_minutes
  FROM {{priced_minutes}}
)
GROUP BY ALL
