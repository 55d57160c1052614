-- Per symbol: news found, matched to both bars, and beyond the 0.0005 band.
WITH @news, @bars,
flags AS (
    SELECT n.symbol,
           CASE WHEN b1.close IS NOT NULL AND b0.close IS NOT NULL AND b0.close <> 0
                THEN (b1.close - b0.close) / b0.close END AS ret
    FROM news n
    ASOF LEFT JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF LEFT JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
)
SELECT symbol, CAST(count(*) AS BIGINT) AS found, CAST(count(ret) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE ret > CAST(0.0005 AS DOUBLE) OR ret < -CAST(0.0005 AS DOUBLE)) AS BIGINT) AS kept
FROM flags GROUP BY symbol
