WITH runs AS (
  SELECT run_date, market, file_name, split_part(file_name, '-', 1) AS symbol,
    count(DISTINCT check_id) - 1 AS retries,
    last(
      CASE WHEN file_digest IS NULL THEN 'no_file' WHEN listed_digest IS NULL THEN 'no_sidecar'
        WHEN file_digest = listed_digest THEN 'match' ELSE 'mismatch' END
      ORDER BY attempt, check_id
    ) AS verdict
  FROM checksum_checks GROUP BY ALL
)
SELECT *, verdict <> 'match' AND NOT EXISTS (
  SELECT 1 FROM runs later
  WHERE later.market = runs.market AND later.file_name = runs.file_name AND later.run_date > runs.run_date
) AS refetch
FROM runs WHERE retries > 0 OR verdict <> 'match'
