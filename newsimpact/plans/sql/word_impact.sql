-- Next-bar moves by asset class and distinct title word.
WITH @news, @bars,
titles AS (SELECT DISTINCT symbol, news_ts, raw_title FROM news WHERE raw_title IS NOT NULL),
moved AS (
    SELECT i.asset_class, (b1.close - b0.close) / b0.close AS ret,
           list_distinct(regexp_extract_all(lower(t.raw_title), '[\p{L}\p{N}]+')) AS words
    FROM titles t JOIN instruments i ON i.symbol = t.symbol
    ASOF JOIN hbars b0 ON t.symbol = b0.symbol AND t.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON t.symbol = b1.symbol AND t.news_ts < b1.bar_ts
    WHERE b0.close <> 0
),
each AS (SELECT asset_class, ret, unnest(words) AS word FROM moved)
SELECT asset_class, word, count(*) AS n, count(*) FILTER (ret > 0.0005) AS n_up, count(*) FILTER (ret < -0.0005) AS n_down,
       avg(ret) AS mean_ret, (count(*) FILTER (ret > 0.0005) - count(*) FILTER (ret < -0.0005)) / count(*) AS tone
FROM each GROUP BY asset_class, word
