-- Ten-bar simple moving average of hourly closes.
WITH RECURSIVE @bars, @indicators
SELECT symbol, bar_ts, sma10 FROM ind
