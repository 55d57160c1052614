-- Modelling form of each line's text: lower case, no links, allowed characters, single spaces.
WITH t AS (
    SELECT line_no, lower(regexp_replace(coalesce(title, '') || ' - ' || coalesce(description, ''),
                          '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS s
    FROM news_rows
),
links AS (SELECT line_no, regexp_replace(s, 'http[^\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|www.[^\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+', '', 'g') AS s FROM t),
kept AS (SELECT line_no, regexp_replace(s, '[^a-z0-9áéíóúüñ.,;:¡!¿?() ]', ' ', 'g') AS s FROM links)
SELECT line_no, trim(regexp_replace(s, ' +', ' ', 'g'), ' ') AS clean FROM kept
