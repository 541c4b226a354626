SELECT archive.market, archive.file_name, sha256(content) AS digest,
  nullif(regexp_extract(body, '[^[:space:]]+'), '') AS listed_digest,
  CASE WHEN listed_digest IS NULL THEN 'no_sidecar' WHEN listed_digest = digest THEN 'match'
    ELSE 'mismatch' END AS verdict
FROM archive_files archive
LEFT JOIN checksum_files sidecar
  ON archive.market = sidecar.market AND sidecar.file_name = archive.file_name || '.CHECKSUM'
WHERE archive.file_name LIKE '%.zip'
