SELECT market, time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(tried_at))) AS window_start,
  count(*) AS tries, count(*) FILTER (http_status = 200 AND error_text IS NULL) AS succeeded,
  count(*) FILTER (http_status = 404) AS not_found, tries - succeeded - not_found AS failed,
  count(*) FILTER (attempt > 1) AS retries
FROM (SELECT DISTINCT * FROM fetch_tries) GROUP BY market, window_start
