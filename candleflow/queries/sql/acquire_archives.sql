SELECT market, symbol, file_name, CASE WHEN verdict IS NULL THEN 'Not_Found' ELSE 'success' END AS status,
  CASE WHEN verdict IS NULL THEN -1 ELSE 1 END AS attempts, octet_length(content) AS size_bytes, verdict,
  CASE WHEN verdict IS NULL THEN 0 WHEN verdict = 'match' THEN 1 ELSE 10 END AS checks
FROM {{backfill_plan}}
LEFT JOIN {{checksum_verify}} USING (market, file_name)
LEFT JOIN archive_files USING (market, file_name)
