WITH stored AS {{stored_hours}},
batch AS MATERIALIZED (
  SELECT *, coalesce(date_trunc('day', newest) - INTERVAL 2 DAY, TIMESTAMP '2017-09-01') AS restart
  FROM {{dedup_minutes}}
  LEFT JOIN (SELECT market, symbol, max(candle_begin_time) AS newest FROM stored GROUP BY ALL)
    USING (market, symbol)
  WHERE NOT regexp_matches(symbol, 'UP|DOWN|BEAR|BULL') AND candle_begin_time >= restart
),
seeds AS MATERIALIZED (
  SELECT market, symbol, restart, arg_max(close, candle_begin_time) AS price
  FROM (SELECT market, symbol, restart FROM batch GROUP BY ALL HAVING min(candle_begin_time) > restart)
  JOIN stored USING (market, symbol)
  WHERE candle_begin_time < restart AND isfinite(close)
  GROUP BY ALL
),
recomputed AS MATERIALIZED (
  WITH minute_rows AS (
    SELECT market, regexp_replace(symbol, '-USDT$', 'USDT') AS symbol, '' AS file_name, 0 AS line_no,
      epoch_ms(candle_begin_time) AS open_time, 0 AS close_time,
      open, high, low, close, volume, quote_volume, trade_num AS "count",
      taker_buy_base_asset_volume AS taker_buy_volume,
      taker_buy_quote_asset_volume AS taker_buy_quote_volume
    FROM (
      SELECT * FROM batch
      UNION ALL BY NAME
      SELECT market, symbol, restart AS candle_begin_time,
        price AS open, price AS high, price AS low, price AS close
      FROM seeds
    )
  )
  SELECT *, true AS is_new FROM {{hourly_labelled}}
)
SELECT market, symbol, candle_begin_time, open, high, low, close, volume, quote_volume, trade_num,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, avg_price_1m, avg_price_5m,
  stop_3_3, stop_6_3, grid_labels, is_new
FROM (
  SELECT * FROM recomputed
  UNION ALL BY NAME
  SELECT *, false AS is_new
  FROM stored
  LEFT JOIN (SELECT market, symbol, min(candle_begin_time) AS cutoff FROM recomputed GROUP BY ALL)
    USING (market, symbol)
  WHERE cutoff IS NULL OR candle_begin_time < cutoff
)
