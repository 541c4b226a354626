-- Every point of every bar's path, padded with the series' last bar.
-- The including statement defines path_bars, with a horizon column.
WITH numbered AS (
  SELECT market, symbol, candle_begin_time, horizon,
    CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(avg_price_1m) THEN avg_price_1m END AS entry,
    row_number() OVER (PARTITION BY market, symbol, horizon ORDER BY candle_begin_time) AS place,
    count(*) OVER (PARTITION BY market, symbol, horizon) AS last_place
  FROM path_bars
)
SELECT a.market, a.symbol, a.candle_begin_time, a.horizon, a.entry, a.step::INT AS step,
  a.place + a.horizon > a.last_place AS provisional, b.candle_begin_time AS point_time,
  CASE WHEN a.step = a.horizon THEN b.entry ELSE b.high END AS high,
  CASE WHEN a.step = a.horizon THEN b.entry ELSE b.low END AS low
FROM (SELECT *, unnest(generate_series(0, horizon)) AS step FROM numbered) a
JOIN numbered b ON a.market = b.market AND a.symbol = b.symbol AND a.horizon = b.horizon
  AND b.place = least(a.place + a.step, a.last_place)
