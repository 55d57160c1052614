-- Per instrument: its API articles if it has a counting response, else its keyword-matched RSS items.
WITH @rss, @dictionary, @api
SELECT symbol, origin, item_key, news_ts, text, source, url FROM fallback
