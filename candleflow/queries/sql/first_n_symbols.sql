SELECT market, symbol, row_number() OVER (PARTITION BY market ORDER BY symbol)::INT AS place
FROM {{symbol_universe}} QUALIFY place <= 5
