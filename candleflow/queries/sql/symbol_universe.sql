SELECT market, symbol, regexp_replace(symbol, 'USDT$', '-USDT') AS dashed_symbol, status
FROM {{current_listings}}
WHERE symbol LIKE '%USDT' AND NOT regexp_matches(symbol, 'UP|DOWN|BEAR|BULL')
