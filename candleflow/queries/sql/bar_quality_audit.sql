SELECT market, file_name, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS repeats,
  count(DISTINCT line_no) FILTER (NOT is_usable) AS bad_time,
  count(DISTINCT line_no) FILTER (is_usable AND close_time::HUGEINT - open_time <> 59999) AS bad_length,
  count(DISTINCT line_no) FILTER (
    open + high + low + close + volume + quote_volume + trade_num
      + taker_buy_base_asset_volume + taker_buy_quote_asset_volume IS NULL
  ) AS missing_value,
  count(DISTINCT line_no) FILTER (
    open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
      OR high < open OR high < low OR high < close OR low > open OR low > close
  ) AS bad_price,
  count(DISTINCT line_no) FILTER (
    volume < 0 OR quote_volume < 0 OR trade_num < 0 OR taker_buy_base_asset_volume < 0
      OR taker_buy_quote_asset_volume < 0 OR (volume = 0 AND quote_volume > 0)
      OR taker_buy_base_asset_volume > volume
  ) AS bad_activity
FROM {{finite_rows}} GROUP BY ALL
