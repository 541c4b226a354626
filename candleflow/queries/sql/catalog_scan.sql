WITH parsed AS (
  SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.symbols[*]') AS entries
  FROM catalog_responses
)
SELECT response_id, position::INT AS position, market, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
  entry ->> 'symbol' AS symbol,
  CASE WHEN json_type(entry, '$.status') = 'VARCHAR' THEN entry ->> 'status' END AS status
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS position FROM parsed)
WHERE json_type(entry, '$.symbol') = 'VARCHAR'
