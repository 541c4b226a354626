SELECT market, symbol, fetched_at FROM {{current_listings}} WHERE symbol LIKE '%USDT' AND status = 'TRADING'
