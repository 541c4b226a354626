WITH listings AS {{snapshot_listings}},
states AS (
  SELECT market, symbol, fetched_at,
    CASE WHEN response_id IS NULL THEN 'ABSENT' ELSE coalesce(status, 'UNKNOWN') END AS state
  FROM (SELECT market, symbol, min(fetched_at) AS first_seen FROM listings GROUP BY ALL)
  JOIN (SELECT DISTINCT market, fetched_at FROM listings) USING (market)
  LEFT JOIN listings USING (market, symbol, fetched_at)
  WHERE fetched_at >= first_seen
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY fetched_at)
    - row_number() OVER (PARTITION BY market, symbol, state ORDER BY fetched_at) AS run
  FROM states
)
SELECT market, symbol, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY market, symbol ORDER BY min(fetched_at)) AS valid_to,
  state, count(*) AS snapshots
FROM runs GROUP BY market, symbol, state, run
