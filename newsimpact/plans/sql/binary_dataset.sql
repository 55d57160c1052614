-- Next-bar direction per headline: last bar at or before, first bar strictly after; up/down only.
WITH @news, @bars,
moved AS (
    SELECT n.news_id, n.symbol, n.news_ts, coalesce(n.raw_title, '') AS text,
           b0.open, b0.high, b0.low, b0.close, (b1.close - b0.close) / b0.close AS ret
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
)
SELECT news_id, symbol, news_ts, text,
       CAST(CASE WHEN ret > CAST(0.0005 AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS label,
       open, high, low, close
FROM moved
WHERE ret > CAST(0.0005 AS DOUBLE) OR ret < -CAST(0.0005 AS DOUBLE)
