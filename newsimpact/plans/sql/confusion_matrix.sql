-- Dense confusion counts per model over the labels seen on either side.
WITH @bars, @argmax, @evaluation
SELECT a.model, CAST(a.label AS INTEGER) AS actual, CAST(p.label AS INTEGER) AS predicted,
       CAST((SELECT count(*) FROM ev WHERE ev.model = a.model AND ev.actual = a.label AND ev.predicted = p.label) AS BIGINT) AS count
FROM labels_seen a JOIN labels_seen p ON a.model = p.model
