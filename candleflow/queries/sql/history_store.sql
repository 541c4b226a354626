SELECT market, symbol, count(*) AS stored_hours, min(candle_begin_time) AS first_hour,
  max(candle_begin_time) AS last_hour, last(close ORDER BY candle_begin_time) AS last_close,
  count(*) - count(close) AS null_closes, count(stop_3_3) AS labelled_hours
FROM {{stored_hours}} GROUP BY ALL
