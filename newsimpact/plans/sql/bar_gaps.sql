-- Holes in every bar series: consecutive bars further apart than one interval.
WITH @bars,
steps AS (
    SELECT symbol, interval, bar_ts, lead(bar_ts) OVER (PARTITION BY symbol, interval ORDER BY bar_ts) AS gap_end,
           CASE WHEN regexp_full_match(interval, '\d+[mhd]')
                THEN CAST(regexp_extract(interval, '(\d+)', 1) AS BIGINT)
                     * CASE right(interval, 1) WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END END AS step
    FROM bars
)
SELECT symbol, interval, bar_ts AS gap_start, gap_end,
       (epoch(gap_end) - epoch(bar_ts)) / 3600.0 AS gap_hours,
       CAST(trunc((epoch(gap_end) - epoch(bar_ts)) / step - 1) AS BIGINT) AS missing_bars
FROM steps
WHERE gap_end IS NOT NULL AND step IS NOT NULL AND epoch(gap_end) - epoch(bar_ts) > step
