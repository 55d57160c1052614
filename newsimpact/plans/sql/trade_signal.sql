-- Long, short or none per stored probability vector at threshold 0.6.
SELECT score_id,
       CASE WHEN probabilities[3] > 0.6 AND NOT isnan(probabilities[3]) THEN 'long'
            WHEN probabilities[1] > 0.6 AND NOT isnan(probabilities[1]) THEN 'short'
            ELSE 'none' END AS side
FROM model_scores
