-- Validated (text, label) rows of the paired dataset.
WITH @news, @bars
SELECT n.news_id, n.text,
       CAST(CASE WHEN (x.close - e.close) / e.close > CAST(0.0015 AS DOUBLE) THEN 2
                 WHEN (x.close - e.close) / e.close < -CAST(0.0015 AS DOUBLE) THEN 0 ELSE 1 END AS INTEGER) AS label
FROM (SELECT *, news_ts + INTERVAL 1 HOUR AS probe FROM news) n
ASOF JOIN hbars e ON n.symbol = e.symbol AND n.news_ts <= e.bar_ts
ASOF JOIN hbars x ON n.symbol = x.symbol AND n.probe <= x.bar_ts
WHERE e.close <> 0
