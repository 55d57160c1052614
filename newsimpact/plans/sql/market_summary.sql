-- Per symbol and UTC day: article count and mean polarity, predicted class counts.
WITH @news, pol_input AS (SELECT news_id AS pid, text AS ptext FROM news), @polarity, @argmax,
art AS (
    SELECT n.symbol, CAST(n.news_ts AS DATE) AS day, count(*) AS n_articles, avg(p.polarity) AS avg_sentiment
    FROM news n JOIN pol p ON p.pid = n.news_id GROUP BY 1, 2
),
cls AS (
    SELECT symbol, CAST(scored_at AS DATE) AS day,
           count(*) FILTER (WHERE argmax = 2) AS bullish, count(*) FILTER (WHERE argmax = 0) AS bearish,
           count(*) FILTER (WHERE argmax = 1) AS neutral
    FROM scored WHERE probabilities IS NOT NULL GROUP BY 1, 2
),
summary AS (
    SELECT coalesce(a.symbol, c.symbol) AS symbol, coalesce(a.day, c.day) AS day,
           CAST(coalesce(a.n_articles, 0) AS BIGINT) AS n_articles, a.avg_sentiment,
           CAST(coalesce(c.bullish, 0) AS BIGINT) AS bullish, CAST(coalesce(c.bearish, 0) AS BIGINT) AS bearish,
           CAST(coalesce(c.neutral, 0) AS BIGINT) AS neutral
    FROM art a FULL JOIN cls c ON a.symbol = c.symbol AND a.day = c.day
)
SELECT * FROM summary
