SELECT market, symbol, count(*) AS archives, count(named_month) AS monthly, count(named_day) AS daily,
  sum(octet_length(content))::BIGINT AS total_bytes, min(covers_from) AS first_day,
  max(covers_to) AS last_day, string_agg(file_name, ',' ORDER BY file_name) AS file_names
FROM {{archive_periods}} GROUP BY ALL
