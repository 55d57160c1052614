-- Latest hourly close per symbol in the two days up to 2025-04-25 18:00 UTC.
WITH @bars
SELECT symbol, bar_ts, close FROM hbars
WHERE bar_ts BETWEEN TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 2 DAY AND TIMESTAMP '2025-04-25 18:00:00'
QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol)
