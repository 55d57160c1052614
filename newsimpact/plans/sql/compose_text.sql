-- Both text forms per line.
SELECT line_no,
       regexp_replace(coalesce(title, '') || ' - ' || coalesce(description, ''),
                      '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text_dash,
       coalesce(title, '') || ' ' || coalesce(description, '') AS text_space
FROM news_rows
