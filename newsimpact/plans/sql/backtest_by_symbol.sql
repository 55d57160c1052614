-- Per model and symbol: trades, total and mean return, win rate.
WITH @bars, @trades
SELECT model, symbol, CAST(count(*) AS BIGINT) AS n, sum(ret) AS total, sum(ret) / count(*) AS avg,
       count(*) FILTER (WHERE ret > 0) / count(*) AS win_rate
FROM trades GROUP BY model, symbol
