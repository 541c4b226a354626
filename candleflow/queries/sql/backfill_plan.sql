WITH restarts AS (
  SELECT market, regexp_replace(symbol, '-USDT$', 'USDT') AS symbol, restart_day FROM {{high_watermark}}
)
SELECT * FROM {{planned_archives}}
