SELECT market, symbol, candle_begin_time, avg_price_1m, avg_price_5m, volume_5m, quote_volume_5m
FROM {{priced_minutes}}
