SELECT market, fetched_at, count(*) AS listed, count(*) FILTER (quoted) AS usdt_quoted,
  count(*) FILTER (quoted AND ordinary) AS wanted,
  count(*) FILTER (quoted AND ordinary AND status = 'TRADING') AS wanted_trading
FROM (
  SELECT *, symbol LIKE '%USDT' AS quoted, NOT regexp_matches(symbol, 'UP|DOWN|BEAR|BULL') AS ordinary
  FROM {{snapshot_listings}}
)
GROUP BY ALL
