WITH bars AS {{sound_hours}}
SELECT symbol, candle_begin_time, perpetual.close / spot.close AS price_ratio,
  avg(perpetual.close / spot.close) OVER recent AS mean_ratio_24h, count(*) OVER recent AS hours_24h,
  perpetual.quote_volume / nullif(perpetual.quote_volume + spot.quote_volume, 0) AS swap_share
FROM bars spot JOIN bars perpetual USING (symbol, candle_begin_time)
WHERE spot.market = 'spot' AND perpetual.market = 'swap'
WINDOW recent AS (PARTITION BY symbol ORDER BY candle_begin_time RANGE INTERVAL 23 HOUR PRECEDING)
