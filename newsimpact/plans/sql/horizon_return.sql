-- Move from the first close at or after the article to the first close at or after +4 hours.
WITH @news, @bars
SELECT n.news_id, n.symbol, n.news_ts, e.bar_ts AS entry_ts, x.bar_ts AS exit_ts,
       e.close AS p0, x.close AS p1, (x.close - e.close) / e.close AS ret
FROM (SELECT *, news_ts + INTERVAL 4 HOUR AS probe FROM news) n
ASOF JOIN hbars e ON n.symbol = e.symbol AND n.news_ts <= e.bar_ts
ASOF JOIN hbars x ON n.symbol = x.symbol AND n.probe <= x.bar_ts
WHERE e.close <> 0
