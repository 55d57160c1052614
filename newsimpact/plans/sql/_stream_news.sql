-- Canonical lines that are on time (ingested within two days of publication); first line per article.
survivors AS (
    SELECT * FROM news
    WHERE ingested_at <= news_ts + INTERVAL 2 DAY
    QUALIFY news_id = min(news_id) OVER (PARTITION BY symbol, title, news_ts)
)
