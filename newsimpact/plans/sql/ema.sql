-- Twelve-bar exponential moving average, warm-up back-filled.
WITH RECURSIVE @bars, @indicators
SELECT symbol, bar_ts, ema12 FROM ind
