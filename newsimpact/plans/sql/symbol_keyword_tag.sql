-- Every (RSS item, symbol) whose keywords occur in the item text, with how many matched.
WITH @rss, @dictionary
SELECT fetch_id, pos, symbol, CAST(count(DISTINCT keyword) AS BIGINT) AS n_keywords FROM rss_tags GROUP BY 1, 2, 3
