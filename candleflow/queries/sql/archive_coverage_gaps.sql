WITH periods AS {{archive_periods}},
spine AS (
  SELECT market, symbol, unnest(generate_series(min(covers_from), max(covers_to), INTERVAL 1 DAY))::DATE AS day
  FROM periods GROUP BY market, symbol
),
days AS (
  SELECT market, symbol, day,
    CASE count(*) FILTER (day BETWEEN covers_from AND covers_to) WHEN 0 THEN 'missing' WHEN 2 THEN 'overlap' END
      AS kind
  FROM spine JOIN periods USING (market, symbol) GROUP BY market, symbol, day
)
SELECT market, symbol, min(day) AS first_day, max(day) AS last_day, kind, count(*)::INT AS days
FROM (
  SELECT *, day - row_number() OVER (PARTITION BY market, symbol, kind ORDER BY day)::INT AS run
  FROM days WHERE kind IS NOT NULL
)
GROUP BY market, symbol, kind, run
