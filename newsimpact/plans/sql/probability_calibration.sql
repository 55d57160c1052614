-- Per model, class and tenth of probability: rows, mean probability and how often the class came true.
WITH @bars, @argmax, @evaluation,
each AS (
    SELECT model, actual, k AS class, probabilities[k + 1] AS p
    FROM (SELECT * FROM ev WHERE len(probabilities) = 3 AND list_min(probabilities) >= 0 AND list_max(probabilities) <= 1),
         (SELECT CAST(unnest(range(3)) AS INTEGER) AS k)
)
SELECT model, class, CAST(b AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n, favg(p) AS mean_p,
       avg(CASE WHEN actual = class THEN 1.0 ELSE 0.0 END) AS actual_share
FROM each JOIN range(10) t(b) ON p >= CAST(b AS DOUBLE) / 10 AND (p < CAST(b + 1 AS DOUBLE) / 10 OR b = 9)
GROUP BY ALL
