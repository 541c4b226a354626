WITH folder AS (
  SELECT market, file_name, landed_at, octet_length(content) AS size_bytes FROM archive_files
  UNION ALL
  SELECT market, file_name, landed_at, strlen(body)
  FROM checksum_files ANTI JOIN archive_files USING (market, file_name)
),
logged AS (
  SELECT market, file_name, max(tried_at) AS logged_at
  FROM fetch_tries WHERE http_status = 200 AND error_text IS NULL GROUP BY ALL
)
SELECT market, file_name,
  CASE WHEN landed_at IS NULL THEN 'gone' WHEN logged_at IS NULL THEN 'new'
    WHEN landed_at > logged_at THEN 'replaced' ELSE 'known' END AS state,
  make_timestamp(epoch_us(logged_at)) AS logged_at,
  make_timestamp(epoch_us(landed_at)) AS landed_at, size_bytes
FROM folder FULL JOIN logged USING (market, file_name)
