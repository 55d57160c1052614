-- Index (0-based) of the first maximal probability; NaN counts as maximal.
scored AS (
    SELECT *,
        CASE WHEN probabilities IS NULL THEN NULL
             WHEN list_position(list_transform(probabilities, lambda x: isnan(x)), true) IS NOT NULL
                 THEN list_position(list_transform(probabilities, lambda x: isnan(x)), true) - 1
             ELSE list_position(probabilities, list_max(probabilities)) - 1 END AS argmax
    FROM model_scores
)
