SELECT market, symbol, candle_begin_time, growth_1h, close / lag(close, 24) OVER series AS growth_24h,
  sqrt(sum(ln(growth_1h) ^ 2) OVER recent) AS volatility_24h,
  max(high) OVER recent / min(low) OVER recent AS range_24h,
  sum(quote_volume) OVER recent AS quote_volume_24h,
  sum(taker_buy_quote_asset_volume) OVER recent / nullif(sum(quote_volume) OVER recent, 0) AS taker_share_24h
FROM (
  SELECT *, close / lag(close) OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) AS growth_1h
  FROM {{sound_hours}}
)
WINDOW series AS (PARTITION BY market, symbol ORDER BY candle_begin_time),
  recent AS (series RANGE INTERVAL 23 HOUR PRECEDING)
QUALIFY count(*) OVER (series RANGE INTERVAL 24 HOUR PRECEDING) = 25
