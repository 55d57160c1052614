-- Per symbol and UTC day with hourly bars: headlines, bars, realized volatility, day return.
WITH @news, @bars,
hourly AS (
    SELECT symbol, CAST(bar_ts AS DATE) AS day, bar_ts, close,
           lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts) AS prev
    FROM hbars
),
daily AS (
    SELECT symbol, day, count(*) AS bars,
           sqrt(sum(CASE WHEN prev <> 0 THEN ((close - prev) / prev) * ((close - prev) / prev) END)) AS realized_vol,
           arg_max(close, bar_ts) AS day_close
    FROM hourly GROUP BY symbol, day
),
chained AS (
    SELECT *, lag(day_close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM daily
),
counts AS (
    SELECT symbol, CAST(news_ts AS DATE) AS day, count(*) AS headlines FROM news GROUP BY symbol, CAST(news_ts AS DATE)
)
SELECT c.symbol, c.day, CAST(coalesce(k.headlines, 0) AS BIGINT) AS headlines, CAST(c.bars AS BIGINT) AS bars,
       c.realized_vol,
       CASE WHEN c.prev_close <> 0 THEN (c.day_close - c.prev_close) / c.prev_close END AS day_return
FROM chained c LEFT JOIN counts k ON k.symbol = c.symbol AND k.day = c.day
