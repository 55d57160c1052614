-- Landed news lines whose publication time does not parse.
WITH @news
SELECT line_no, published_at, symbol, ingested_at FROM news_parsed WHERE news_ts IS NULL
