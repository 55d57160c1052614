-- Per symbol and labelling threshold: next-bar moves up, flat and down, and the flat share.
WITH @news, @bars,
moved AS (
    SELECT n.symbol, (b1.close - b0.close) / b0.close AS ret
    FROM news n
    ASOF JOIN hbars b0 ON n.symbol = b0.symbol AND n.news_ts >= b0.bar_ts
    ASOF JOIN hbars b1 ON n.symbol = b1.symbol AND n.news_ts < b1.bar_ts
    WHERE b0.close <> 0
),
thresholds AS (SELECT unnest([CAST(0.0003 AS DOUBLE), CAST(0.0005 AS DOUBLE), CAST(0.001 AS DOUBLE), CAST(0.0015 AS DOUBLE), CAST(0.002 AS DOUBLE)]) AS threshold)
SELECT m.symbol, t.threshold, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE ret > t.threshold) AS BIGINT) AS up,
       CAST(count(*) FILTER (WHERE ret <= t.threshold AND ret >= -t.threshold) AS BIGINT) AS flat,
       CAST(count(*) FILTER (WHERE ret < -t.threshold) AS BIGINT) AS down,
       count(*) FILTER (WHERE ret <= t.threshold AND ret >= -t.threshold) / count(*) AS share_flat
FROM moved m, thresholds t GROUP BY 1, 2
