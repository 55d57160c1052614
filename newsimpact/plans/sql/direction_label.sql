-- Bracket returns labelled under the ordinal and neutral-last encodings.
WITH @news, @bars,
moved AS (
    SELECT n.news_id, (b1.close - b0.close) / b0.close AS ret
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
)
SELECT news_id, ret,
       CAST(CASE WHEN ret > CAST(0.0005 AS DOUBLE) THEN 2 WHEN ret < -CAST(0.0005 AS DOUBLE) THEN 0 ELSE 1 END AS INTEGER) AS ordinal,
       CAST(CASE WHEN ret > CAST(0.0005 AS DOUBLE) THEN 1 WHEN ret < -CAST(0.0005 AS DOUBLE) THEN 0 ELSE 2 END AS INTEGER) AS neutral_last
FROM moved
