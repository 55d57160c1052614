-- Daily bars from hourly ones, beside the vendor's daily bars.
WITH @bars,
hours AS (
    SELECT symbol, CAST(bar_ts AS DATE) AS day, count(*) AS n_bars, first(open ORDER BY bar_ts) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY bar_ts) AS close, CAST(sum(volume) AS BIGINT) AS volume
    FROM bars WHERE interval = '1h' GROUP BY ALL
),
vendor AS (
    SELECT symbol, CAST(bar_ts AS DATE) AS day, open AS o, high AS h, low AS l, close AS c FROM bars WHERE interval = '1d'
    QUALIFY row_number() OVER (PARTITION BY symbol, CAST(bar_ts AS DATE) ORDER BY bar_ts) = 1
)
SELECT symbol, day, coalesce(n_bars, 0) AS n_bars, open, high, low, close, volume, c AS vendor_close,
       open = o AND high = h AND low = l AND close = c AS agrees
FROM hours FULL JOIN vendor USING (symbol, day)
