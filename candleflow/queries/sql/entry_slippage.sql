SELECT market, symbol, count(*) AS hours, avg(one) AS mean_1m, avg(five) AS mean_5m,
  list(one ORDER BY one)[(95 * count(*) + 99) // 100] AS p95_1m,
  list(five ORDER BY five)[(95 * count(*) + 99) // 100] AS p95_5m
FROM (
  SELECT *, 10000 * abs(avg_price_1m - open) / open AS one, 10000 * abs(avg_price_5m - open) / open AS five
  FROM {{sound_hours}} WHERE volume > 0
)
GROUP BY ALL
