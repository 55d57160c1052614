-- Predicted class index and name per stored probability vector.
WITH @argmax
SELECT score_id, CAST(argmax AS INTEGER) AS pred_label,
       CASE argmax WHEN 0 THEN 'down' WHEN 1 THEN 'flat' WHEN 2 THEN 'up' END AS pred_name
FROM scored WHERE probabilities IS NOT NULL
