-- Close over previous close minus one per hourly bar.
WITH RECURSIVE @bars, @indicators
SELECT symbol, bar_ts, ret FROM ind
