-- Missing volumes take the next known volume of the same (symbol, interval) series, else 0.
WITH @bars
SELECT symbol, interval, bar_ts,
       CAST(coalesce(volume, first_value(volume IGNORE NULLS) OVER (
           PARTITION BY symbol, interval ORDER BY bar_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS BIGINT) AS volume_filled
FROM bars
