-- Indicators by direct step-by-step recursion over each symbol's rows.
ib AS (
    SELECT symbol, bar_ts, open, high, low, close,
           row_number() OVER w AS rn, lag(close) OVER w AS pc, count(*) OVER (PARTITION BY symbol) AS n
    FROM hbars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
),
ix AS (
    SELECT *,
           CASE WHEN rn = 1 THEN 0.0 ELSE close - pc END AS chg,
           CASE WHEN rn = 1 THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
    FROM ib
),
iy AS (
    SELECT *, avg(tr) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr14,
           avg(close) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sma10
    FROM ix
),
rec AS (
    SELECT symbol, rn, close AS e, greatest(chg, 0.0) AS g, greatest(-chg, 0.0) AS l, CAST(NULL AS DOUBLE) AS a
    FROM iy WHERE rn = 1
    UNION ALL
    SELECT y.symbol, y.rn,
           (11.0 / 13.0) * r.e + (2.0 / 13.0) * y.close,
           (13.0 / 14.0) * r.g + (1.0 / 14.0) * greatest(y.chg, 0.0),
           (13.0 / 14.0) * r.l + (1.0 / 14.0) * greatest(-y.chg, 0.0),
           CASE WHEN y.rn = 14 THEN y.tr14 WHEN y.rn > 14 THEN (13.0 * r.a + y.tr) / 14.0 END
    FROM rec r JOIN iy y ON y.symbol = r.symbol AND y.rn = r.rn + 1
),
ind AS (
    SELECT y.symbol, y.bar_ts, y.open, y.high, y.low, y.close,
           CASE WHEN y.rn = 1 OR y.pc = 0 THEN 0.0 ELSE y.close / y.pc - 1 END AS ret,
           y.sma10,
           CASE WHEN y.n < 12 THEN 0.0
                WHEN y.rn < 12 THEN max(CASE WHEN y.rn = 12 THEN r.e END) OVER (PARTITION BY y.symbol)
                ELSE r.e END AS ema12,
           CASE WHEN y.rn < 14 THEN 0.0 WHEN r.l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + r.g / r.l) END AS rsi14,
           CASE WHEN y.rn < 14 THEN 0.0 ELSE r.a END AS atr14
    FROM iy y JOIN rec r ON r.symbol = y.symbol AND r.rn = y.rn
)
