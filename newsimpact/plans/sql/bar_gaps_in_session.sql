-- Bars missing while the market was open, with every expected time listed.
WITH @bars,
kinds AS (
    SELECT DISTINCT symbol, interval,
           CASE WHEN interval = '1d' THEN 1440
                WHEN regexp_full_match(interval, '0*[1-9][0-9]*[mh]')
                THEN CAST(interval[:-2] AS BIGINT) * CASE WHEN interval[-1] = 'h' THEN 60 ELSE 1 END END AS step
    FROM bars
),
days AS (
    SELECT symbol, opens_at, closes_at,
           unnest(generate_series(date_trunc('day', opens_at), closes_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
    FROM trading_sessions
),
expected AS (
    SELECT DISTINCT symbol, interval, t
    FROM (SELECT symbol, interval, step, opens_at, closes_at, day,
                 unnest(generate_series(day, day + INTERVAL 1439 MINUTE, to_minutes(step))) AS t
          FROM days JOIN kinds USING (symbol) WHERE step IS NOT NULL)
    WHERE interval = '1d' OR (t >= opens_at AND t < closes_at)
),
listed AS (SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY t) AS place FROM expected),
held AS (
    SELECT symbol, interval, t, place, lead(t) OVER w AS next_t, lead(place) OVER w AS next_place
    FROM listed SEMI JOIN bars b ON b.symbol = listed.symbol AND b.interval = listed.interval AND b.bar_ts = listed.t
    WINDOW w AS (PARTITION BY symbol, interval ORDER BY t)
)
SELECT symbol, interval, t AS last_bar_ts, next_t AS next_bar_ts, next_place - place - 1 AS missing_bars
FROM held WHERE next_place - place > 1
