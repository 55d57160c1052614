-- Every instrument's labelled 4-hour moves at each bar interval it has, over the 14 days up to 2025-04-28.
WITH @rss, @dictionary, @api, @bars,
recent AS (
    SELECT *, news_ts + INTERVAL 4 HOUR AS probe FROM fallback
    WHERE news_ts BETWEEN TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 14 DAY AND TIMESTAMP '2025-04-28 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY symbol, news_ts, text, url ORDER BY origin, item_key) = 1
),
placed AS (SELECT * FROM recent JOIN (SELECT DISTINCT symbol, interval FROM bars) USING (symbol)),
moved AS (
    SELECT n.*, e.ticker, e.close AS price_t0, x.close AS price_texit, (x.close - e.close) / e.close AS ret,
           CAST(CASE WHEN n.interval IN ('1m', '5m', '15m', '60m', '1h') THEN 0.0005 ELSE 0.002 END AS DOUBLE) AS threshold
    FROM placed n
    ASOF JOIN bars e ON n.symbol = e.symbol AND n.interval = e.interval AND n.news_ts <= e.bar_ts
    ASOF JOIN bars x ON n.symbol = x.symbol AND n.interval = x.interval AND n.probe <= x.bar_ts
    WHERE e.close <> 0
)
SELECT symbol, ticker, interval, news_ts, text, source, url, price_t0, price_texit, ret, threshold,
       CAST(CASE WHEN ret > threshold THEN 2 WHEN ret < -threshold THEN 0 ELSE 1 END AS INTEGER) AS label
FROM moved
