-- The stored history, with its times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(candle_begin_time)) AS candle_begin_time) FROM hourly_history
