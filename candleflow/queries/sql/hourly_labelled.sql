SELECT * FROM {{hourly_bars}}
JOIN (
  SELECT market, symbol, candle_begin_time,
    string_agg(label, ',' ORDER BY profit, loss DESC) AS grid_labels
  FROM {{delivered_labels}} GROUP BY ALL
) USING (market, symbol, candle_begin_time)
