-- The archives that cover each series in restarts (market, symbol, restart_day) through today.
WITH days AS (
  SELECT *, unnest(generate_series(restart_day, as_of, INTERVAL 1 DAY))::DATE AS day
  FROM restarts JOIN market_settings USING (market)
),
marked AS (
  SELECT *, count(*) OVER (PARTITION BY market, symbol, last_day(day)) = dayofmonth(last_day(day))
    AND date_diff('month', day, as_of) >= CASE WHEN last_month_published THEN 1 ELSE 2 END AS whole
  FROM days
)
SELECT DISTINCT market, symbol, CASE WHEN whole THEN 'monthly' ELSE 'daily' END AS granularity,
  CASE WHEN whole THEN date_trunc('month', day)::DATE ELSE day END AS period_start,
  symbol || '-1m-' || left(day::VARCHAR, CASE WHEN whole THEN 7 ELSE 10 END) || '.zip' AS file_name,
  base_url || '/' || granularity || '/klines/' || symbol || '/1m/' || file_name AS url,
  url || '.CHECKSUM' AS checksum_url
FROM marked
