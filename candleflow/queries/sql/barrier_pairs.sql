-- The default grid of take-profit and stop-loss fractions.
SELECT profit_text::DOUBLE AS profit, loss_text::DOUBLE AS loss,
  'stop[' || profit_text || '_' || loss_text || ']' AS label_name
FROM unnest(['0.02', '0.05', '0.08', '0.1', '0.12', '0.15', '0.2', '0.3', '0.5', '100']) p(profit_text),
  unnest(['-0.02', '-0.05', '-0.08', '-0.1', '-0.12', '-0.15', '-0.2', '-0.3', '-0.5', '-1']) l(loss_text)
