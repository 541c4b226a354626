SELECT market, symbol, min(candle_begin_time) AS first_hour, max(candle_begin_time) AS last_hour,
  count(candle_begin_time) AS stored_hours, coalesce(last_hour, TIMESTAMP '2017-09-03') AS watermark,
  watermark::DATE - 2 AS restart_day, (as_of - watermark::DATE)::INT AS days_behind
FROM (SELECT market, dashed_symbol AS symbol FROM {{symbol_universe}})
JOIN market_settings USING (market)
LEFT JOIN {{stored_hours}} USING (market, symbol)
GROUP BY market, symbol, as_of
