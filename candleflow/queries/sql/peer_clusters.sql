WITH RECURSIVE links AS MATERIALIZED (
  SELECT market, unnest([symbol, peer]) AS reached, unnest([peer, symbol]) AS neighbour
  FROM {{correlated_peers}} WHERE round(correlation, 9) >= 0.5
),
reach AS (
  SELECT market, symbol, symbol AS reached FROM hourly_history
  UNION
  SELECT market, symbol, neighbour FROM reach JOIN links USING (market, reached)
)
SELECT market, symbol, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
