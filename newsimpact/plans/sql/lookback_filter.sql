-- News within the 7 days up to 2025-04-01 12:00 UTC, both ends inclusive.
WITH @news
SELECT news_id, symbol, news_ts, text FROM news
WHERE news_ts BETWEEN TIMESTAMP '2025-04-01 12:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2025-04-01 12:00:00'
