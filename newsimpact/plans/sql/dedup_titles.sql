-- First landed line per exact title; null titles dropped.
SELECT line_no, symbol, published_at, title, description, source, url FROM news_rows
WHERE title IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY title)
