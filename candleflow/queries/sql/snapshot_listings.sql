-- The winning entry of each symbol in each catalog snapshot.
SELECT * FROM {{catalog_scan}}
QUALIFY row_number() OVER (PARTITION BY market, fetched_at, symbol ORDER BY response_id DESC, position DESC) = 1
