WITH decided AS (
  SELECT * FROM fetch_tries WHERE http_status = 404 OR (http_status = 200 AND error_text IS NULL)
  QUALIFY row_number() OVER (PARTITION BY run_date, market, file_name ORDER BY attempt, try_id) = 1
)
SELECT run_date, market, file_name,
  CASE WHEN http_status = 200 THEN 'success' WHEN last_attempt >= 10 THEN 'failed' ELSE 'stopped' END AS status,
  coalesce(attempt, last_attempt) AS attempts, coalesce(attempt > 1, false) AS retried
FROM (SELECT run_date, market, file_name, max(attempt) AS last_attempt FROM fetch_tries GROUP BY ALL)
LEFT JOIN decided USING (run_date, market, file_name)
WHERE http_status IS DISTINCT FROM 404
