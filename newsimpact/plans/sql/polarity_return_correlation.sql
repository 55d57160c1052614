-- Per symbol: headline polarity against the next-bar return, over all matched articles.
WITH @news, @bars,
moved AS (
    SELECT n.news_id, n.symbol, coalesce(n.raw_title, '') AS text,
           (b1.close - b0.close) / b0.close AS ret
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
),
pol_input AS (SELECT news_id AS pid, text AS ptext FROM moved), @polarity
SELECT m.symbol, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN stddev_pop(p.polarity) > 0 AND stddev_pop(m.ret) > 0 THEN corr(p.polarity, m.ret) END AS correlation,
       CAST(count(*) FILTER (WHERE p.polarity > 0) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE p.polarity < 0) AS BIGINT) AS n_negative,
       avg(m.ret) FILTER (WHERE p.polarity > 0) AS mean_ret_positive,
       avg(m.ret) FILTER (WHERE p.polarity < 0) AS mean_ret_negative,
       avg(m.ret) FILTER (WHERE p.polarity = 0) AS mean_ret_neutral
FROM moved m JOIN pol p ON p.pid = m.news_id
GROUP BY m.symbol
