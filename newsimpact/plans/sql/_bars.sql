-- Vendor bar lines typed; junk lines drop; per (ticker, interval, bar_ts) the least Datetime wins.
bars_typed AS (
    SELECT ticker, interval, Datetime,
        CASE
            WHEN regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                THEN timezone('UTC', try_cast(Datetime AS TIMESTAMPTZ))
            WHEN regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(Datetime AS TIMESTAMP)
        END AS bar_ts,
        try_cast(Open AS DOUBLE) AS open, try_cast(High AS DOUBLE) AS high,
        try_cast(Low AS DOUBLE) AS low, try_cast(Close AS DOUBLE) AS close,
        try_cast(Volume AS BIGINT) AS volume,
        regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2}') AS is_date,
        Open AS raw_open, High AS raw_high, Low AS raw_low, Close AS raw_close, Volume AS raw_volume
    FROM price_rows
),
bars AS (
    SELECT i.symbol, t.ticker, t.interval, t.bar_ts, t.open, t.high, t.low, t.close, t.volume, t.Datetime
    FROM bars_typed t JOIN instruments i ON i.ticker = t.ticker
    WHERE t.bar_ts IS NOT NULL AND isfinite(t.open) AND isfinite(t.high) AND isfinite(t.low) AND isfinite(t.close)
    QUALIFY row_number() OVER (PARTITION BY t.ticker, t.interval, t.bar_ts ORDER BY t.Datetime) = 1
),
hbars AS (
    SELECT i.symbol, t.bar_ts, t.open, t.high, t.low, t.close, t.volume
    FROM bars_typed t JOIN instruments i ON i.ticker = t.ticker
    WHERE t.interval = '1h' AND NOT t.is_date AND t.bar_ts IS NOT NULL
      AND isfinite(t.open) AND isfinite(t.high) AND isfinite(t.low) AND isfinite(t.close)
    QUALIFY row_number() OVER (PARTITION BY i.symbol, t.bar_ts ORDER BY t.Datetime) = 1
)
