-- Hourly bars with return, SMA-10, EMA-12, RSI-14 and ATR-14.
WITH RECURSIVE @bars, @indicators
SELECT symbol, bar_ts, open, high, low, close, ret, sma10, ema12, rsi14, atr14 FROM ind
