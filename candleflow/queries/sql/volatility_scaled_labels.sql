WITH path_bars AS (
  SELECT *, 24 AS horizon, ln(close) - lag(ln(close)) OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) AS change
  FROM {{sound_hours}}
),
widths AS (
  SELECT market, symbol, candle_begin_time,
    sqrt(sum(change * change) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)) AS width
  FROM path_bars
  WINDOW series AS (PARTITION BY market, symbol ORDER BY candle_begin_time)
  QUALIFY width > 0
    AND count(*) OVER (series RANGE BETWEEN INTERVAL 25 HOUR PRECEDING AND INTERVAL 24 HOUR FOLLOWING) = 50
),
touches AS (
  SELECT market, symbol, candle_begin_time, width,
    min(step) FILTER (high > entry * (1 + width)) AS up, min(step) FILTER (low < entry * (1 - width)) AS down
  FROM widths JOIN {{path_points}} USING (market, symbol, candle_begin_time) GROUP BY ALL
)
SELECT market, symbol, candle_begin_time, width,
  CASE WHEN up = down THEN 2 WHEN least(up, down) = up THEN 1 WHEN down IS NOT NULL THEN -1 ELSE 0 END
    AS label,
  least(up, down) AS touch_offset
FROM touches
