-- The flagship rows with their matched bar time.
flagship AS (
    SELECT n.news_id, n.symbol, n.news_ts, coalesce(n.raw_title, '') AS text, b0.bar_ts AS b0_ts,
           b0.open, b0.high, b0.low, b0.close,
           CASE WHEN (b1.close - b0.close) / b0.close > CAST(0.0005 AS DOUBLE) THEN 1
                WHEN (b1.close - b0.close) / b0.close < -CAST(0.0005 AS DOUBLE) THEN 0 END AS label
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
),
flag AS (SELECT * FROM flagship WHERE label IS NOT NULL)
