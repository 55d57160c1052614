-- The 24 hourly OHLC bars ending at each flagship row's matched bar, oldest first.
WITH @news, @bars, @flagship,
hist AS (
    SELECT symbol, bar_ts,
           list([open, high, low, close]) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS seq
    FROM hbars
)
SELECT f.news_id, h.seq FROM flag f JOIN hist h ON h.symbol = f.symbol AND h.bar_ts = f.b0_ts WHERE len(h.seq) = 24
