-- Newest 20 articles per symbol in the 24 hours up to 2025-04-25 18:00 UTC.
WITH @news
SELECT symbol, CAST(rank AS INTEGER) AS rank, news_id, news_ts, text FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY news_ts DESC, news_id DESC) AS rank
    FROM news
    WHERE news_ts BETWEEN TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2025-04-25 18:00:00'
) WHERE rank <= 20
