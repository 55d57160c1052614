-- Vendor news lines whose publication time parses, as UTC instants.
news_parsed AS (
    SELECT line_no, symbol, published_at, title, description, source, url, ingested_at,
        CASE
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(published_at AS TIMESTAMPTZ))
            WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(published_at AS TIMESTAMP)
            WHEN regexp_full_match(published_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT')
                THEN try_strptime(published_at, '%a, %d %b %Y %H:%M:%S GMT')
        END AS news_ts
    FROM news_rows
),
news AS (
    SELECT line_no AS news_id, symbol, news_ts,
        coalesce(title, '') AS title, coalesce(description, '') AS description,
        coalesce(source, '') AS source, coalesce(url, '') AS url,
        regexp_replace(coalesce(title, '') || ' - ' || coalesce(description, ''),
                       '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text,
        title AS raw_title, source AS raw_source, url AS raw_url, ingested_at
    FROM news_parsed
    WHERE news_ts IS NOT NULL
)
