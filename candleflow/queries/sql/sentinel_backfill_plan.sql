WITH marks AS (
  SELECT market, coalesce(max(candle_begin_time), TIMESTAMP '2017-09-03') AS watermark
  FROM market_settings
  LEFT JOIN market_sentinels USING (market)
  LEFT JOIN {{stored_hours}} USING (market, symbol)
  GROUP BY market
),
restarts AS (
  SELECT market, symbol, watermark::DATE - 2 AS restart_day
  FROM {{symbol_universe}} JOIN marks USING (market)
)
SELECT * FROM {{planned_archives}} JOIN marks USING (market)
