WITH bars AS {{dedup_minutes}},
lives AS (SELECT market, symbol, min(candle_begin_time) AS born, max(candle_begin_time) AS gone FROM bars GROUP BY ALL),
silences AS (
  SELECT market, candle_begin_time + INTERVAL 1 MINUTE AS outage_start,
    lead(candle_begin_time) OVER (PARTITION BY market ORDER BY candle_begin_time) - INTERVAL 1 MINUTE
      AS outage_end
  FROM (SELECT DISTINCT market, candle_begin_time FROM bars)
  QUALIFY outage_start <= outage_end
)
SELECT market, outage_start, outage_end, date_diff('minute', outage_start, outage_end) + 1 AS minutes,
  count(*) AS live_series
FROM silences JOIN lives USING (market)
WHERE outage_start BETWEEN born AND gone
GROUP BY ALL HAVING live_series >= 3
