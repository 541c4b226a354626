WITH bars AS {{ordinary_hours}},
breadth AS (
  SELECT market, b.candle_begin_time, count(*) AS members, count(*) FILTER (b.close > a.close) AS advancing,
    count(*) FILTER (b.close < a.close) AS declining, avg(b.close / a.close) AS mean_growth
  FROM bars a JOIN bars b USING (market, symbol)
  WHERE b.candle_begin_time = a.candle_begin_time + INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT *, 100 * product(mean_growth) OVER (PARTITION BY market ORDER BY candle_begin_time) AS index_level
FROM breadth
