WITH path_bars AS (SELECT *, unnest([6, 12, 24, 72, 168]) AS horizon FROM {{stored_hours}}),
path_pairs AS (SELECT 0.05::DOUBLE AS profit, -0.05::DOUBLE AS loss)
SELECT market, symbol, horizon,
  count(*) FILTER (label = 1) AS profit_first, count(*) FILTER (label = -1) AS loss_first,
  count(*) FILTER (label = 2) AS same_bar, count(*) FILTER (label = 0) AS neither,
  count(*) FILTER (label = 0 AND provisional) AS undecided
FROM {{pair_labels}} GROUP BY ALL
