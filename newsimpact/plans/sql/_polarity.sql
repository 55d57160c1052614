-- Lexicon polarity of a text: mean clipped score of lexicon words, modified by the word before.
pol_words AS (
    SELECT pt.pid, w.word, w.i, pt.ws
    FROM (SELECT pid, regexp_extract_all(lower(ptext), '[\p{L}\p{N}]+') AS ws FROM pol_input) pt,
         LATERAL (SELECT unnest(pt.ws) AS word, unnest(range(1, len(pt.ws) + 1)) AS i) w
),
pol_hits AS (
    SELECT t.pid,
           least(greatest(lw.score * coalesce(CASE WHEN m.kind = 'negator' THEN -0.5
                                                   WHEN m.kind = 'intensifier' THEN m.score END, 1.0), -1.0), 1.0) AS s
    FROM pol_words t
    JOIN lexicon lw ON lw.term = t.word AND lw.kind = 'word'
    LEFT JOIN lexicon m ON t.i > 1 AND m.term = t.ws[t.i - 1] AND m.kind IN ('intensifier', 'negator')
),
pol AS (
    SELECT p.pid, coalesce(avg(h.s), 0.0) AS polarity, CAST(count(h.s) AS BIGINT) AS n_matched
    FROM pol_input p LEFT JOIN pol_hits h ON h.pid = p.pid GROUP BY p.pid
)
