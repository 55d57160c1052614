-- Subword ids and attention mask of length 128: greedy longest pieces per word, [CLS] ... [SEP], [PAD].
WITH RECURSIVE
lines AS (
    SELECT line_no,
           regexp_replace(coalesce(title, '') || ' - ' || coalesce(description, ''),
                          '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text
    FROM news_rows
),
line_words AS (
    SELECT line_no, regexp_extract_all(lower(text), '[\p{P}\p{S}]|[^\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}\p{P}\p{S}]+') AS ws FROM lines
),
word_at AS (
    SELECT l.line_no, u.k AS wpos, l.ws[u.k + 1] AS word
    FROM line_words l, LATERAL (SELECT unnest(range(len(l.ws))) AS k) u
),
words AS (SELECT DISTINCT word FROM word_at),
longest AS (SELECT max(length(piece)) AS m FROM word_pieces),
-- For every word and start position, the longest piece that matches there.
best AS (
    SELECT w.word, s.st, max(s.ln) AS ln
    FROM words w, longest,
         LATERAL (SELECT st, ln FROM range(length(w.word)) a(st), range(1, least(longest.m, length(w.word) - st) + 1) b(ln)) s
    JOIN word_pieces p ON p.piece = CASE WHEN s.st = 0 THEN '' ELSE '##' END || substr(w.word, s.st + 1, s.ln)
    WHERE length(w.word) <= 100
    GROUP BY 1, 2
),
walk(word, st, step, piece_id) AS (
    SELECT w.word, 0, 0, CAST(NULL AS BIGINT) FROM words w WHERE length(w.word) <= 100
    UNION ALL
    SELECT k.word, k.st + b.ln, k.step + 1,
           (SELECT piece_id FROM word_pieces WHERE piece = CASE WHEN k.st = 0 THEN '' ELSE '##' END || substr(k.word, k.st + 1, b.ln))
    FROM walk k JOIN best b ON b.word = k.word AND b.st = k.st
    WHERE k.st < length(k.word)
),
covered AS (SELECT word FROM walk GROUP BY word HAVING max(st) = max(length(word))),
word_ids AS (
    SELECT w.word,
           CASE WHEN c.word IS NOT NULL
                THEN (SELECT list(piece_id ORDER BY step) FROM walk k WHERE k.word = w.word AND k.step > 0)
                ELSE [(SELECT piece_id FROM word_pieces WHERE piece = '[UNK]')] END AS ids
    FROM words w LEFT JOIN covered c ON c.word = w.word
),
line_ids AS (
    SELECT l.line_no, coalesce(flatten(list(i.ids ORDER BY a.wpos) FILTER (WHERE a.wpos IS NOT NULL)), []) AS ids
    FROM lines l LEFT JOIN word_at a ON a.line_no = l.line_no LEFT JOIN word_ids i ON i.word = a.word
    GROUP BY l.line_no
),
specials AS (
    SELECT max(piece_id) FILTER (WHERE piece = '[CLS]') AS cls, max(piece_id) FILTER (WHERE piece = '[SEP]') AS sep,
           max(piece_id) FILTER (WHERE piece = '[PAD]') AS pad FROM word_pieces
),
seqs AS (SELECT l.line_no, list_concat([s.cls], l.ids[1:126], [s.sep]) AS seq, s.pad FROM line_ids l, specials s)
SELECT line_no,
       CAST(list_concat(seq, list_transform(range(128 - len(seq)), lambda x: pad)) AS BIGINT[]) AS input_ids,
       CAST(list_concat(list_transform(range(len(seq)), lambda x: 1), list_transform(range(128 - len(seq)), lambda x: 0)) AS INTEGER[]) AS attention_mask
FROM seqs
