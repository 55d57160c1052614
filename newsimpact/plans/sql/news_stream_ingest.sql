-- Deduplicated canonical news: on-time lines, the least line per (symbol, title, time).
WITH @news, @stream_news
SELECT news_id, symbol, news_ts, title, description, source, url, text, ingested_at FROM survivors
