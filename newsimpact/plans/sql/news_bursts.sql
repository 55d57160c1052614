-- Per symbol and UTC hour with headlines: count, previous 24 hours' count, burst flag.
WITH @news,
counts AS (
    SELECT symbol, date_trunc('hour', news_ts) AS hour, count(*) AS headlines
    FROM news GROUP BY symbol, date_trunc('hour', news_ts)
),
prior AS (
    SELECT symbol, hour, headlines,
           coalesce(sum(headlines) OVER (PARTITION BY symbol ORDER BY epoch(hour)
                                         RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) AS prior_24h
    FROM counts
)
SELECT symbol, hour, CAST(headlines AS BIGINT) AS headlines, CAST(prior_24h AS BIGINT) AS prior_24h,
       headlines >= 3 AND headlines * 24 > prior_24h * 3 AS burst
FROM prior
