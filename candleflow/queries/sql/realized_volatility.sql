WITH linked AS (
  SELECT *, lag(close) OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) AS previous FROM {{dense_minutes}}
),
changes AS (SELECT *, ln(CASE WHEN close > 0 AND previous > 0 THEN close / previous END) AS change FROM linked)
SELECT market, symbol, candle_begin_time::DATE AS day, count(*) AS minutes,
  count(*) FILTER (is_filled) AS filled_minutes, count(change) AS "returns",
  sqrt(coalesce(sum(change * change), 0)) AS volatility,
  sqrt(coalesce(sum(change * change) FILTER (change < 0), 0)) AS downside_volatility,
  coalesce(max(abs(change)), 0) AS largest_move
FROM changes GROUP BY ALL
