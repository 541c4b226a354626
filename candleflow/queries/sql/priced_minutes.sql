-- Filled minutes with both average prices.
SELECT *, coalesce(quote_volume / nullif(volume, 0), open) AS avg_price_1m,
  coalesce(quote_volume_5m / nullif(volume_5m, 0), open) AS avg_price_5m
FROM (
  SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(volume) OVER five END AS volume_5m,
    CASE WHEN count(*) OVER five = 5 THEN sum(quote_volume) OVER five END AS quote_volume_5m
  FROM {{dense_minutes}}
  WINDOW five AS (
    PARTITION BY market, symbol ORDER BY candle_begin_time ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
  )
)
