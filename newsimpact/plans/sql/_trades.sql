-- Stored scores as 24-hour trades at threshold 0.6, priced on hourly closes.
sig AS (
    SELECT score_id, symbol, model, scored_at AS t0,
           CASE WHEN probabilities[3] > 0.6 AND NOT isnan(probabilities[3]) THEN 'long'
                WHEN probabilities[1] > 0.6 AND NOT isnan(probabilities[1]) THEN 'short' END AS side
    FROM model_scores
),
trades AS (
    SELECT s.score_id, s.symbol, s.model, s.t0, s.side, e.close AS price_t0, x.close AS price_exit,
           CASE WHEN s.side = 'long' THEN (x.close - e.close) / e.close ELSE -((x.close - e.close) / e.close) END AS ret
    FROM (SELECT *, t0 + INTERVAL 24 HOUR AS probe FROM sig WHERE side IS NOT NULL) s
    ASOF JOIN hbars e ON s.symbol = e.symbol AND s.t0 <= e.bar_ts
    ASOF JOIN hbars x ON s.symbol = x.symbol AND s.probe <= x.bar_ts
    WHERE e.close <> 0
)
