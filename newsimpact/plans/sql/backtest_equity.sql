-- Per model and exit day: trades, their return, the running total and its distance from the highest so far.
WITH @bars, @trades,
ended AS (
    SELECT t.model, t.ret, CAST(x.bar_ts AS DATE) AS day
    FROM (SELECT *, t0 + INTERVAL 24 HOUR AS probe FROM trades) t ASOF JOIN hbars x ON t.symbol = x.symbol AND t.probe <= x.bar_ts
),
daily AS (SELECT model, day, CAST(count(*) AS BIGINT) AS n, sum(ret) AS day_ret FROM ended GROUP BY ALL),
curve AS (SELECT *, sum(day_ret) OVER (PARTITION BY model ORDER BY day) AS equity FROM daily)
SELECT *, greatest(max(equity) OVER (PARTITION BY model ORDER BY day), 0) - equity AS drawdown FROM curve
