-- Per symbol: absolute bar move into each headline's anchor bar against the move after it.
WITH @news, @bars,
framed AS (
    SELECT symbol, bar_ts, close,
           lag(close) OVER w AS prev_close, lead(close) OVER w AS next_close
    FROM hbars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
),
moves AS (
    SELECT n.symbol, abs((b.close - b.prev_close) / b.prev_close) AS before,
           abs((b.next_close - b.close) / b.close) AS after
    FROM news n
    ASOF JOIN framed b ON n.symbol = b.symbol AND n.news_ts >= b.bar_ts
    WHERE b.prev_close <> 0 AND b.close <> 0 AND b.next_close IS NOT NULL
)
SELECT symbol, CAST(count(*) AS BIGINT) AS n, avg(before) AS mean_abs_before, avg(after) AS mean_abs_after,
       avg(CASE WHEN after > before THEN 1.0 ELSE 0.0 END) AS share_after_larger
FROM moves
GROUP BY symbol
