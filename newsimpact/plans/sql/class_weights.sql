-- Balanced weights N / (K * n_c) of the temporal training rows' labels.
WITH @news, @bars, @flagship,
train AS (
    SELECT label FROM flag
    QUALIFY row_number() OVER (ORDER BY news_ts, news_id) <= floor(count(*) OVER () * (1 - CAST(0.2 AS DOUBLE)))
),
c AS (SELECT label, count(*) AS n FROM train GROUP BY label)
SELECT CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS n,
       CAST((SELECT sum(n) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * n) AS weight
FROM c
