-- EURUSD=X hourly bars from 2025-03-02 to 2025-03-12, both ends inclusive.
WITH @bars
SELECT ticker, '1h' AS interval, bar_ts, open, high, low, close, volume FROM bars
WHERE ticker = 'EURUSD=X' AND interval IN ('1h', '60m')
  AND bar_ts BETWEEN TIMESTAMP '2025-03-03 00:00:00' - INTERVAL 1 DAY AND TIMESTAMP '2025-03-10 00:00:00' + INTERVAL 2 DAY
