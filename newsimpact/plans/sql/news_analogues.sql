-- The five most similar earlier headlines of each new one, by comparing all of a symbol's titles.
WITH @news, @bars,
titled AS (
    SELECT news_id, symbol, news_ts, raw_title, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS words FROM news
),
fresh AS (
    SELECT * FROM titled
    WHERE news_ts BETWEEN TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2025-04-25 18:00:00'
),
past AS (
    SELECT n.*, (b1.close - b0.close) / b0.close AS ret
    FROM titled n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0 AND n.news_ts < TIMESTAMP '2025-04-25 18:00:00' - INTERVAL 24 HOUR
      AND b1.bar_ts <= TIMESTAMP '2025-04-25 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY n.symbol, n.raw_title, n.news_ts ORDER BY n.news_id) = 1
),
pairs AS (
    SELECT f.news_id, f.symbol, p.news_id AS past_id, p.news_ts, p.ret,
           len(list_intersect(f.words, p.words)) AS both_have, len(f.words) + len(p.words) AS together
    FROM fresh f JOIN past p ON f.symbol = p.symbol
)
SELECT news_id, CAST(row_number() OVER w AS INTEGER) AS rank, symbol, past_id, both_have / (together - both_have) AS similarity, ret
FROM pairs WHERE both_have > 0
WINDOW w AS (PARTITION BY news_id ORDER BY both_have / (together - both_have) DESC, news_ts DESC, past_id)
QUALIFY row_number() OVER w <= 5
