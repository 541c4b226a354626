WITH bars AS {{stored_hours}}
SELECT market, symbol, candle_begin_time + INTERVAL 1 HOUR AS first_hour,
  lead(candle_begin_time) OVER series - INTERVAL 1 HOUR AS last_hour, 'missing' AS kind,
  date_diff('hour', candle_begin_time, lead(candle_begin_time) OVER series) - 1 AS hours
FROM bars
WINDOW series AS (PARTITION BY market, symbol ORDER BY candle_begin_time)
QUALIFY hours > 0
UNION ALL
SELECT market, symbol, min(candle_begin_time), max(candle_begin_time), 'flat', count(*)
FROM (
  SELECT *, candle_begin_time - to_hours(row_number() OVER (PARTITION BY market, symbol ORDER BY candle_begin_time)) AS run
  FROM bars WHERE volume = 0 AND trade_num = 0
)
GROUP BY market, symbol, run HAVING count(*) >= 6
