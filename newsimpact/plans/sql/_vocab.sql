-- Word vocabulary of the parsed corpus: ids from 2 by frequency, ties by first appearance.
corpus AS (SELECT news_id AS line_no, text FROM news),
corpus_words AS (
    SELECT line_no, list_filter(string_split(regexp_replace(lower(text), '[\t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]', ' ', 'g'), ' '),
                                lambda w: w <> '') AS ws
    FROM corpus
),
word_pos AS (
    SELECT c.line_no, u.token, u.pos FROM corpus_words c,
           LATERAL (SELECT unnest(c.ws) AS token, unnest(range(len(c.ws))) AS pos) u
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY frequency DESC, first_line, first_pos) + 1 AS INTEGER) AS token_id, frequency
    FROM (SELECT token, CAST(count(*) AS BIGINT) AS frequency, arg_min(line_no, line_no * 1000000 + pos) AS first_line,
                 min(line_no * 1000000 + pos) AS first_pos
          FROM word_pos GROUP BY token)
    QUALIFY token_id < 5000
),
encoded AS (
    SELECT c.line_no,
           coalesce(list(coalesce(v.token_id, 1) ORDER BY w.pos) FILTER (WHERE w.pos IS NOT NULL), []) AS ids
    FROM corpus c LEFT JOIN word_pos w ON w.line_no = c.line_no LEFT JOIN vocab v ON v.token = w.token
    GROUP BY c.line_no
)
