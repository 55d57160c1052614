-- Fourteen-bar average true range.
WITH RECURSIVE @bars, @indicators
SELECT symbol, bar_ts, atr14 FROM ind
