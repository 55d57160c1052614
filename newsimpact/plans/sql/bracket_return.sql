-- Move from the close of the last bar at or before to the close of the first bar after.
WITH @news, @bars
SELECT n.news_id, n.symbol, n.news_ts, b0.bar_ts AS b0_ts, b1.bar_ts AS b1_ts,
       b0.open, b0.high, b0.low, b0.close, (b1.close - b0.close) / b0.close AS ret
FROM news n
ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
WHERE b0.close <> 0
