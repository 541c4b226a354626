WITH bars AS {{dedup_minutes}},
spine AS (
  SELECT market, symbol,
    unnest(generate_series(min(candle_begin_time), max(candle_begin_time), INTERVAL 1 MINUTE))
      AS candle_begin_time
  FROM bars GROUP BY market, symbol
),
joined AS (
  SELECT *, last_value(close IGNORE NULLS)
    OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) AS known_close
  FROM spine LEFT JOIN bars USING (market, symbol, candle_begin_time)
)
SELECT market, symbol, candle_begin_time,
  coalesce(open, known_close) AS open, coalesce(high, known_close) AS high,
  coalesce(low, known_close) AS low, known_close AS close,
  coalesce(volume, 0) AS volume, coalesce(quote_volume, 0) AS quote_volume,
  coalesce(trade_num, 0) AS trade_num,
  coalesce(taker_buy_base_asset_volume, 0) AS taker_buy_base_asset_volume,
  coalesce(taker_buy_quote_asset_volume, 0) AS taker_buy_quote_asset_volume,
  file_name IS NULL AS is_filled
FROM joined
