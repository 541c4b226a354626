SELECT market, symbol, ((so_far - turnover) // 1000000)::BIGINT AS bar_no,
  min(t) AS first_minute, max(t) AS last_minute, arg_min(open, t) AS open, max(high) AS high,
  min(low) AS low, arg_max(close, t) AS close, sum(turnover)::BIGINT AS turnover, count(*) AS minutes
FROM (
  SELECT *, candle_begin_time AS t, floor(quote_volume)::BIGINT AS turnover,
    sum(floor(quote_volume)::BIGINT) OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) AS so_far
  FROM {{dedup_minutes}}
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND quote_volume > 0 AND quote_volume < 1e12
)
GROUP BY ALL
