WITH daily AS (
  SELECT market, symbol, candle_begin_time::DATE AS day, sum(quote_volume) AS turnover
  FROM {{ordinary_hours}} GROUP BY ALL
),
candidates AS (
  SELECT market, today.day, symbol, sum(past.turnover) AS quote_volume_7d
  FROM daily today JOIN daily past USING (market, symbol)
  WHERE today.day - past.day BETWEEN 1 AND 7
  GROUP BY ALL HAVING quote_volume_7d > 0
)
SELECT market, day, symbol,
  row_number() OVER (PARTITION BY market, day ORDER BY round(quote_volume_7d) DESC, symbol)::INT AS place,
  quote_volume_7d, quote_volume_7d / sum(quote_volume_7d) OVER (PARTITION BY market, day) AS share
FROM candidates QUALIFY place <= 20
