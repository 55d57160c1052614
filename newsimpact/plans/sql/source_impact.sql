-- Per news source: size of the next-bar move after its articles.
WITH @news, @bars,
moved AS (
    SELECT n.source, n.symbol, (b1.close - b0.close) / b0.close AS ret
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
)
SELECT source, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols,
       avg(abs(ret)) AS mean_abs_ret,
       avg(CASE WHEN abs(ret) > CAST(0.0005 AS DOUBLE) THEN 1.0 ELSE 0.0 END) AS share_beyond_band,
       avg(ret) AS mean_ret
FROM moved
GROUP BY source
