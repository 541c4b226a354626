WITH RECURSIVE trades AS MATERIALIZED {{barrier_trades}},
linked AS MATERIALIZED (
  SELECT a.*, b.candle_begin_time AS next_entry
  FROM trades a ASOF LEFT JOIN trades b
    ON a.market = b.market AND a.symbol = b.symbol AND a.exit_time < b.candle_begin_time
),
chain AS (
  SELECT *, 1::BIGINT AS trade_no, growth AS equity FROM linked
  QUALIFY row_number() OVER (PARTITION BY market, symbol ORDER BY candle_begin_time) = 1
  UNION ALL
  SELECT l.*, c.trade_no + 1, c.equity * l.growth
  FROM chain c JOIN linked l
    ON c.market = l.market AND c.symbol = l.symbol AND c.next_entry = l.candle_begin_time
)
SELECT market, symbol, trade_no, candle_begin_time AS entry_time, exit_time, label, growth, equity
FROM chain
