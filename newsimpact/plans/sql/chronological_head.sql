-- First 100 parsed articles by publication time, then id.
WITH @news
SELECT CAST(row_number() OVER (ORDER BY news_ts, news_id) AS INTEGER) AS position, news_id, symbol, news_ts, text
FROM news ORDER BY news_ts, news_id LIMIT 100
