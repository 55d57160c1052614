-- Per-class precision, recall, F1 and support with accuracy, macro and weighted rows.
WITH @bars, @argmax, @evaluation,
per AS (
    SELECT l.model, l.label,
           count(*) FILTER (WHERE ev.actual = l.label AND ev.predicted = l.label) AS tp,
           count(*) FILTER (WHERE ev.predicted = l.label) AS npred,
           count(*) FILTER (WHERE ev.actual = l.label) AS support
    FROM labels_seen l JOIN ev ON ev.model = l.model GROUP BY l.model, l.label
),
prf AS (
    SELECT model, label, support,
           CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS p,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r
    FROM per
),
prf1 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM prf),
tot AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct FROM ev GROUP BY model)
SELECT model, CAST(label AS VARCHAR) AS row, p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support FROM prf1
UNION ALL
SELECT model, 'accuracy', NULL, NULL, correct / n, CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT prf1.model, 'macro avg', avg(p), avg(r), avg(f), CAST(any_value(n) AS BIGINT) FROM prf1 JOIN tot USING (model) GROUP BY prf1.model
UNION ALL
SELECT prf1.model, 'weighted avg', sum(p * support) / any_value(n), sum(r * support) / any_value(n),
       sum(f * support) / any_value(n), CAST(any_value(n) AS BIGINT)
FROM prf1 JOIN tot USING (model) GROUP BY prf1.model
