-- The default grid's labels for the hours made from the delivered minutes.
WITH path_bars AS (SELECT *, 24 AS horizon FROM {{hourly_bars}}), path_pairs AS {{barrier_pairs}}
SELECT * FROM {{pair_labels}}
