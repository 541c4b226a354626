WITH batches AS (
  SELECT * REPLACE (
    make_timestamp(epoch_us(candle_begin_time)) AS candle_begin_time,
    make_timestamp(epoch_us(staged_at)) AS staged_at
  )
  FROM staged_bars WHERE NOT regexp_matches(symbol, 'UP|DOWN|BEAR|BULL')
)
SELECT market, symbol, candle_begin_time, open, high, low, close, volume, quote_volume, trade_num,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, avg_price_1m, avg_price_5m,
  stop_3_3, stop_6_3, stop_3_6, staged_at
FROM (SELECT * FROM {{stored_hours}} UNION ALL BY NAME SELECT * FROM batches) bar
WHERE NOT EXISTS (
  SELECT 1 FROM batches later
  WHERE later.market = bar.market AND later.symbol = bar.symbol
    AND later.staged_at > coalesce(bar.staged_at, '-infinity')
    AND later.candle_begin_time <= bar.candle_begin_time
)
