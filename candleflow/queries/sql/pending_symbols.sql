SELECT market, symbol FROM {{symbol_universe}}
WHERE (market, dashed_symbol) NOT IN (SELECT (market, symbol) FROM staged_bars)
