-- Every instrument's labelled 4-hour moves over the 14 days up to 2025-04-28, from RSS items alone.
WITH @rss, @dictionary, @bars,
picked AS (
    SELECT t.symbol, r.pub_ts AS news_ts, r.text, min_by(r.source, r.fetch_id || ':' || r.pos) AS source, CAST(NULL AS VARCHAR) AS url
    FROM rss r JOIN (SELECT DISTINCT fetch_id, pos, symbol FROM rss_tags) t USING (fetch_id, pos)
    GROUP BY ALL
),
recent AS (
    SELECT *, news_ts + INTERVAL 4 HOUR AS probe FROM picked
    WHERE news_ts BETWEEN TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 14 DAY AND TIMESTAMP '2025-04-28 00:00:00'
),
moved AS (
    SELECT n.symbol, n.news_ts, n.text, n.source, n.url, e.close AS price_t0, x.close AS price_texit,
           (x.close - e.close) / e.close AS ret
    FROM recent n
    ASOF JOIN hbars e ON n.symbol = e.symbol AND n.news_ts <= e.bar_ts
    ASOF JOIN hbars x ON n.symbol = x.symbol AND n.probe <= x.bar_ts
    WHERE e.close <> 0
)
SELECT m.symbol, i.ticker, m.news_ts, m.text, m.source, m.url, m.price_t0, m.price_texit, m.ret,
       CAST(CASE WHEN ret > CAST(0.0005 AS DOUBLE) THEN 2 WHEN ret < -CAST(0.0005 AS DOUBLE) THEN 0 ELSE 1 END AS INTEGER) AS label
FROM moved m JOIN instruments i ON i.symbol = m.symbol
