SELECT archive.market, archive.file_name,
  make_timestamp(epoch_us(greatest(archive.landed_at, sidecar.landed_at))) AS paired_at,
  sha256(content) AS digest, regexp_extract(body, '[^[:space:]]+') = digest AS verified
FROM archive_files archive
JOIN checksum_files sidecar
  ON archive.market = sidecar.market AND sidecar.file_name = archive.file_name || '.CHECKSUM'
WHERE archive.file_name LIKE '%.zip'
