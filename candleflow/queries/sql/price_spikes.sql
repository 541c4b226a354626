SELECT market, symbol, candle_begin_time, close, median(close) OVER nearby AS local_median,
  close / local_median AS ratio
FROM {{dedup_minutes}}
WHERE close > 0
WINDOW nearby AS (
  PARTITION BY market, symbol ORDER BY candle_begin_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY count(*) OVER nearby = 11 AND (ratio > 1.1 OR ratio < 0.9)
