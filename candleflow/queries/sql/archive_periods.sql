-- Each archive with the days that its name covers, if the name has a known form.
SELECT *, split_part(file_name, '-', 1) AS symbol,
  try_strptime(regexp_extract(file_name, '^[^-]+-1m-(\d{4}-\d\d)\.zip$', 1), '%Y-%m')::DATE AS named_month,
  try_strptime(regexp_extract(file_name, '^[^-]+-1m-(\d{4}-\d\d-\d\d)\.zip$', 1), '%Y-%m-%d')::DATE AS named_day,
  coalesce(named_day, named_month) AS covers_from, coalesce(named_day, last_day(named_month)) AS covers_to
FROM archive_files WHERE file_name LIKE '%.zip'
