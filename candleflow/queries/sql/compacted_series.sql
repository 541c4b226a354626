WITH given AS (
  SELECT market, symbol FROM hourly_history
  UNION ALL
  SELECT market, symbol FROM staged_bars WHERE NOT regexp_matches(symbol, 'UP|DOWN|BEAR|BULL')
)
SELECT market, symbol, count(*) AS stored_hours, min(candle_begin_time) AS first_hour,
  max(candle_begin_time) AS last_hour, last(close ORDER BY candle_begin_time) AS last_close,
  any_value(given_rows) - count(*) AS freed_rows, count(*) AS disk_rows
FROM {{replace_tail}}
JOIN (SELECT market, symbol, count(*) AS given_rows FROM given GROUP BY ALL) USING (market, symbol)
GROUP BY ALL
