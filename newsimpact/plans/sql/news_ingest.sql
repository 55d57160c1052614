-- Canonical typed news: lines whose time parses, text fields null as '', composed text.
WITH @news
SELECT news_id, symbol, news_ts, title, description, source, url, text, ingested_at FROM news
