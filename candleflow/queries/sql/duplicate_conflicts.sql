WITH conflicts AS (
  SELECT market, symbol, epoch_ms(open_time) AS candle_begin_time,
    count(DISTINCT (file_name, line_no)) AS source_lines,
    count(DISTINCT (
      open, high, low, close, volume, quote_volume, trade_num,
      taker_buy_base_asset_volume, taker_buy_quote_asset_volume
    )) AS versions,
    min(close) AS min_close, max(close) AS max_close
  FROM {{finite_rows}} WHERE is_usable GROUP BY ALL HAVING versions > 1
)
SELECT market, symbol, candle_begin_time, source_lines, versions, file_name AS kept_file,
  line_no AS kept_line, close AS kept_close, min_close, max_close
FROM conflicts JOIN {{dedup_minutes}} USING (market, symbol, candle_begin_time)
