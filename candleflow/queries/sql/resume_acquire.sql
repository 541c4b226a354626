SELECT market, symbol, file_name, url, coalesce(verdict, 'absent') AS reason
FROM {{backfill_plan}} LEFT JOIN {{checksum_verify}} USING (market, file_name)
WHERE reason <> 'match'
  AND (market, regexp_replace(symbol, 'USDT$', '-USDT')) NOT IN (SELECT (market, symbol) FROM staged_bars)
