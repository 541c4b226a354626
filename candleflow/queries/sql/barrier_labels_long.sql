SELECT market, symbol, candle_begin_time, label_name, profit, loss, entry,
  entry * (1 + profit) AS profit_price, entry * (1 + loss) AS loss_price, label
FROM {{delivered_labels}} JOIN {{barrier_pairs}} USING (profit, loss)
