SELECT bar.market, bar.symbol, candle_begin_time, state, valid_from AS state_since,
  coalesce(state = 'TRADING', false) AS tradable
FROM {{stored_hours}} bar
LEFT JOIN {{listing_status_history}} listing
  ON bar.market = listing.market AND bar.symbol = regexp_replace(listing.symbol, 'USDT$', '-USDT')
  AND candle_begin_time >= valid_from AND candle_begin_time < coalesce(valid_to, 'infinity')
