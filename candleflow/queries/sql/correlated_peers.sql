WITH bars AS {{sound_hours}},
changes AS (
  SELECT market, symbol, b.candle_begin_time, ln(b.close / a.close) AS change
  FROM bars a JOIN bars b USING (market, symbol)
  WHERE b.candle_begin_time = a.candle_begin_time + INTERVAL 1 HOUR
),
compared AS (
  SELECT market, a.symbol, b.symbol AS peer, count(*) AS hours, corr(a.change, b.change) AS correlation
  FROM changes a JOIN changes b USING (market, candle_begin_time)
  WHERE a.symbol <> b.symbol
  GROUP BY ALL HAVING count(*) >= 96 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT market, symbol, peer,
  row_number() OVER (PARTITION BY market, symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
  hours, correlation
FROM compared QUALIFY place <= 5
