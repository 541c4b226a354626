SELECT *, CASE WHEN profit_minute < loss_minute THEN 1 WHEN loss_minute < profit_minute THEN -1 ELSE 2 END
  AS resolved
FROM (
  SELECT t.market, t.symbol, t.candle_begin_time, profit, loss, tie_hour,
    min(m.candle_begin_time) FILTER (high > entry * (1 + profit)) AS profit_minute,
    min(m.candle_begin_time) FILTER (low < entry * (1 + loss)) AS loss_minute
  FROM (
    SELECT *, candle_begin_time + to_hours(touch_offset) AS tie_hour
    FROM {{delivered_labels}} WHERE label = 2 AND entry > 0
  ) t
  JOIN {{dense_minutes}} m
    ON t.market = m.market AND t.symbol = m.symbol AND tie_hour = date_trunc('hour', m.candle_begin_time)
  GROUP BY ALL
)
