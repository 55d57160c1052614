-- Mean cumulative return 1 to 6 hourly bars after a headline, by the tone of its title.
WITH @news, @bars,
later AS (
    SELECT symbol, bar_ts, close,
           [lead(close, 1) OVER w, lead(close, 2) OVER w, lead(close, 3) OVER w,
            lead(close, 4) OVER w, lead(close, 5) OVER w, lead(close, 6) OVER w] AS closes
    FROM hbars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
),
anchored AS (
    SELECT n.news_id, coalesce(n.raw_title, '') AS text, b.close, b.closes
    FROM news n
    ASOF JOIN later b ON n.symbol = b.symbol AND n.news_ts >= b.bar_ts
    WHERE b.close <> 0
),
pol_input AS (SELECT news_id AS pid, text AS ptext FROM anchored), @polarity,
steps AS (
    SELECT CASE WHEN p.polarity > 0 THEN 'positive' WHEN p.polarity < 0 THEN 'negative' ELSE 'neutral' END AS tone,
           s.k AS bars_after, (s.c - a.close) / a.close AS ret
    FROM anchored a JOIN pol p ON p.pid = a.news_id,
         LATERAL (SELECT unnest(range(1, 7)) AS k, unnest(a.closes) AS c) s
)
SELECT tone, CAST(bars_after AS INTEGER) AS bars_after, CAST(count(*) AS BIGINT) AS n, avg(ret) AS mean_ret,
       avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS share_up
FROM steps WHERE ret IS NOT NULL
GROUP BY tone, bars_after
