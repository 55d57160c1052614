-- Lexicon polarity of every line's 'title - description' text.
WITH pol_input AS (
    SELECT line_no AS pid,
           regexp_replace(coalesce(title, '') || ' - ' || coalesce(description, ''),
                          '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS ptext
    FROM news_rows
), @polarity
SELECT pid AS line_no, polarity, n_matched FROM pol
