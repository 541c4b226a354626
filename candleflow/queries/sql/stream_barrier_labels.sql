SELECT market, symbol, candle_begin_time, entry, label FROM {{barrier_trades}}
