-- Per-feature mean and population deviation over all flagship price sequences; 0 becomes 1.
WITH @news, @bars, @flagship,
hist AS (
    SELECT symbol, bar_ts,
           list([open, high, low, close]) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS seq
    FROM hbars
),
steps AS (
    SELECT unnest(h.seq) AS step FROM flag f JOIN hist h ON h.symbol = f.symbol AND h.bar_ts = f.b0_ts WHERE len(h.seq) = 24
),
feats AS (
    SELECT 'open' AS feature, step[1] AS x FROM steps UNION ALL SELECT 'high', step[2] FROM steps
    UNION ALL SELECT 'low', step[3] FROM steps UNION ALL SELECT 'close', step[4] FROM steps
)
SELECT feature, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS std FROM feats GROUP BY feature
