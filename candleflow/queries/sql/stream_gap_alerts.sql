SELECT market, symbol, gap_start, gap_end, minutes FROM {{gap_report}} WHERE minutes >= 30
