SELECT market, symbol, candle_begin_time + INTERVAL 1 MINUTE AS gap_start,
  lead(candle_begin_time) OVER series - INTERVAL 1 MINUTE AS gap_end,
  date_diff('minute', candle_begin_time, lead(candle_begin_time) OVER series) - 1 AS minutes,
  last_value(close IGNORE NULLS) OVER series AS fill_price, lead(open) OVER series AS next_open
FROM {{dedup_minutes}}
WINDOW series AS (PARTITION BY market, symbol ORDER BY candle_begin_time)
QUALIFY minutes > 0
