-- Last bar of the symbol at or before each article; none keeps nulls.
WITH @news, @bars
SELECT n.news_id, n.symbol, n.news_ts, b.bar_ts, b.open, b.high, b.low, b.close
FROM news n ASOF LEFT JOIN hbars b ON n.symbol = b.symbol AND n.news_ts >= b.bar_ts
