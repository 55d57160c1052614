-- Complete score vectors with the realised 1-hour ordinal direction at 0.0015.
ev AS (
    SELECT s.score_id, s.model, s.probabilities, s.argmax AS predicted,
           CASE WHEN (x.close - e.close) / e.close > CAST(0.0015 AS DOUBLE) THEN 2
                WHEN (x.close - e.close) / e.close < -CAST(0.0015 AS DOUBLE) THEN 0 ELSE 1 END AS actual
    FROM (SELECT *, scored_at + INTERVAL 1 HOUR AS probe FROM scored
          WHERE probabilities IS NOT NULL AND NOT list_bool_or(list_transform(probabilities, lambda x: x IS NULL OR isnan(x)))) s
    ASOF JOIN hbars e ON s.symbol = e.symbol AND s.scored_at <= e.bar_ts
    ASOF JOIN hbars x ON s.symbol = x.symbol AND s.probe <= x.bar_ts
    WHERE e.close <> 0
),
labels_seen AS (
    SELECT DISTINCT model, actual AS label FROM ev UNION SELECT DISTINCT model, predicted FROM ev
)
