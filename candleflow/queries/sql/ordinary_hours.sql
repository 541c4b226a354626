-- Sound bars of the symbols that are not leveraged tokens.
SELECT * FROM {{sound_hours}} WHERE NOT regexp_matches(symbol, 'UP|DOWN|BEAR|BULL')
