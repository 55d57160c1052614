-- Per flagship label: rows, mean headline polarity, share of positive headlines.
WITH @news, @bars,
flag AS (
    SELECT n.news_id, coalesce(n.raw_title, '') AS text,
           CASE WHEN (b1.close - b0.close) / b0.close > CAST(0.0005 AS DOUBLE) THEN 1
                WHEN (b1.close - b0.close) / b0.close < -CAST(0.0005 AS DOUBLE) THEN 0 END AS label
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
),
pol_input AS (SELECT news_id AS pid, text AS ptext FROM flag WHERE label IS NOT NULL), @polarity
SELECT CAST(f.label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS n, avg(p.polarity) AS mean_polarity,
       avg(CASE WHEN p.polarity > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM flag f JOIN pol p ON p.pid = f.news_id GROUP BY f.label
