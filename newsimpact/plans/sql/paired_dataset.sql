-- Article with the close at or after it and the close one hour later; ordinal label at 0.0015.
WITH @news, @bars,
moved AS (
    SELECT n.news_id, n.symbol, n.news_ts, n.text, n.raw_source AS source, n.raw_url AS url,
           e.close AS price_t0, x.close AS price_t, (x.close - e.close) / e.close AS ret
    FROM (SELECT *, news_ts + INTERVAL 1 HOUR AS probe FROM news) n
    ASOF JOIN hbars e ON n.symbol = e.symbol AND n.news_ts <= e.bar_ts
    ASOF JOIN hbars x ON n.symbol = x.symbol AND n.probe <= x.bar_ts
    WHERE e.close <> 0
)
SELECT *, CAST(CASE WHEN ret > CAST(0.0015 AS DOUBLE) THEN 2 WHEN ret < -CAST(0.0015 AS DOUBLE) THEN 0 ELSE 1 END AS INTEGER) AS label
FROM moved
