-- Per symbol at 2025-04-25 18:00 UTC: last day's 20 newest articles' polarity, class counts, last price, action.
WITH @news, @bars,
recent AS (
    SELECT * FROM news
    WHERE news_ts BETWEEN TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2025-04-25 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY news_ts DESC, news_id DESC) <= 20
),
pol_input AS (SELECT news_id AS pid, text AS ptext FROM recent), @polarity, @argmax,
art AS (SELECT r.symbol, count(*) AS n_articles, avg(p.polarity) AS avg_sentiment FROM recent r JOIN pol p ON p.pid = r.news_id GROUP BY 1),
cls AS (
    SELECT symbol, count(*) FILTER (WHERE argmax = 2) AS bullish, count(*) FILTER (WHERE argmax = 0) AS bearish,
           count(*) FILTER (WHERE argmax = 1) AS neutral
    FROM scored
    WHERE probabilities IS NOT NULL
      AND scored_at BETWEEN TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2025-04-25 18:00:00'
    GROUP BY 1
),
lastp AS (
    SELECT symbol, arg_max(close, bar_ts) AS last_price FROM hbars
    WHERE bar_ts BETWEEN TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 2 DAY AND TIMESTAMP '2025-04-25 18:00:00'
    GROUP BY 1
),
rep AS (
    SELECT coalesce(a.symbol, c.symbol) AS symbol, CAST(coalesce(a.n_articles, 0) AS BIGINT) AS n_articles, a.avg_sentiment,
           CAST(coalesce(c.bullish, 0) AS BIGINT) AS bullish, CAST(coalesce(c.bearish, 0) AS BIGINT) AS bearish,
           CAST(coalesce(c.neutral, 0) AS BIGINT) AS neutral
    FROM art a FULL JOIN cls c ON a.symbol = c.symbol
)
SELECT rep.*, l.last_price,
       CASE WHEN bullish > bearish AND avg_sentiment > 0.1 THEN 'buy'
            WHEN bearish > bullish AND avg_sentiment < -0.1 THEN 'sell' ELSE 'hold' END AS action
FROM rep LEFT JOIN lastp l ON l.symbol = rep.symbol
