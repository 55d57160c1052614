-- 1 if the up probability exceeds 0.5, else 0; null array gives null.
SELECT score_id,
       CAST(CASE WHEN probabilities IS NULL THEN NULL
                 WHEN probabilities[3] > 0.5 AND NOT isnan(probabilities[3]) THEN 1 ELSE 0 END AS INTEGER) AS pred
FROM model_scores
