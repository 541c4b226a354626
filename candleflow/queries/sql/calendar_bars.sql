SELECT market, symbol, period, date_trunc(period, t)::DATE AS period_start,
  arg_min(open, t) AS open, max(high) AS high, min(low) AS low, arg_max(close, t) AS close,
  sum(volume) AS volume, sum(quote_volume) AS quote_volume, sum(trade_num)::BIGINT AS trade_num,
  sum(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
  sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume,
  sum(quote_volume) / nullif(sum(volume), 0) AS vwap, count(*) AS hours
FROM (SELECT *, candle_begin_time AS t, unnest(['day', 'week', 'month']) AS period FROM {{sound_hours}})
GROUP BY ALL
