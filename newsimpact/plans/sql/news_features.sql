-- Indicators of each flagship row's matched bar.
WITH RECURSIVE @news, @bars, @flagship, @indicators
SELECT f.news_id, CAST(f.label AS INTEGER) AS label, i.ret, i.sma10, i.ema12, i.rsi14, i.atr14
FROM flag f JOIN ind i ON i.symbol = f.symbol AND i.bar_ts = f.b0_ts
