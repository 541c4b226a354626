-- The listings of each market's newest snapshot.
SELECT * FROM {{snapshot_listings}} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY market)
