-- Every line's publication time as a UTC instant, with whether it parsed.
WITH @news
SELECT line_no, published_at, news_ts, news_ts IS NOT NULL AS ok FROM news_parsed
