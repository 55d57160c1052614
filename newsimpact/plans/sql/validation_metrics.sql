-- Per model: rows, mean categorical cross-entropy of normalised probabilities, accuracy.
WITH @bars, @argmax, @evaluation
SELECT model, CAST(count(*) AS BIGINT) AS n,
       avg(-ln(least(greatest(probabilities[actual + 1] / list_sum(probabilities), 1e-7), 1 - 1e-7))) AS loss,
       avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ev GROUP BY model
