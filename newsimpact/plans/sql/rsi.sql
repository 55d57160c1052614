-- Fourteen-bar relative strength index.
WITH RECURSIVE @bars, @indicators
SELECT symbol, bar_ts, rsi14 FROM ind
