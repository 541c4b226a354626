-- Stored bars with finite positive prices and finite, non-negative activity.
SELECT * FROM {{stored_hours}}
WHERE len([p FOR p IN [open, high, low, close, avg_price_1m, avg_price_5m] IF isfinite(p) AND p > 0]) = 6
  AND len([
    a FOR a IN [volume, quote_volume, trade_num, taker_buy_base_asset_volume, taker_buy_quote_asset_volume]
    IF isfinite(a) AND a >= 0
  ]) = 5
