WITH sides AS (
  SELECT *, [open, high, low, close, volume, quote_volume, trade_num,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, avg_price_1m, avg_price_5m] AS numbers
  FROM (
    SELECT *, 'old' AS side FROM {{stored_hours}}
    UNION ALL BY NAME SELECT *, 'new' AS side FROM {{replace_tail}}
  )
)
SELECT market, symbol, candle_begin_time,
  CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'deleted'
    WHEN a.numbers IS DISTINCT FROM b.numbers THEN 'changed'
    WHEN a.stop_3_3 IS DISTINCT FROM b.stop_3_3 THEN 'relabelled' END AS change,
  a.close AS old_close, b.close AS new_close, a.stop_3_3 AS old_label, b.stop_3_3 AS new_label
FROM (FROM sides WHERE side = 'old') a
FULL JOIN (FROM sides WHERE side = 'new') b USING (market, symbol, candle_begin_time)
WHERE change IS NOT NULL
