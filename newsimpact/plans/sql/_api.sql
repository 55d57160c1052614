-- Articles of counting search-API responses, and the instruments that have a counting response.
api_ok AS (
    SELECT response_id, symbol, body FROM api_responses
    WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.status') = 'ok'
),
api_arts AS (
    SELECT o.response_id, o.symbol, CAST(u.pos AS INTEGER) AS pos, json_extract(o.body, '$.articles[' || u.pos || ']') AS a
    FROM api_ok o, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(o.body, '$.articles'), 0) AS BIGINT))) AS pos) u
),
api_rows AS (
    SELECT response_id, pos, symbol, json_extract_string(a, '$.publishedAt') AS pub,
           json_extract_string(a, '$.title') AS title, json_extract_string(a, '$.description') AS description,
           json_extract_string(a, '$.url') AS url, json_extract_string(a, '$.source.name') AS source
    FROM api_arts
),
api AS (
    SELECT response_id, pos, symbol, CAST(response_id AS VARCHAR) || ':' || CAST(pos AS VARCHAR) AS item_key,
           CASE WHEN regexp_full_match(pub, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(pub AS TIMESTAMPTZ)) END AS news_ts,
           title, description, url, source,
           regexp_replace(coalesce(title, '') || ' - ' || coalesce(description, ''),
                          '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text
    FROM api_rows
),
api_dated AS (SELECT * FROM api WHERE news_ts IS NOT NULL),
counting AS (SELECT DISTINCT symbol FROM api_ok WHERE symbol IN (SELECT symbol FROM instruments)),
fallback AS (
    SELECT a.symbol, 'api' AS origin, a.item_key, a.news_ts, a.text, a.source, a.url
    FROM api_dated a WHERE a.symbol IN (SELECT symbol FROM counting)
    UNION ALL
    SELECT DISTINCT t.symbol, 'rss', CAST(r.fetch_id AS VARCHAR) || ':' || CAST(r.pos AS VARCHAR), r.pub_ts, r.text, r.source, r.url
    FROM rss r JOIN rss_tags t ON t.fetch_id = r.fetch_id AND t.pos = r.pos
    WHERE t.symbol NOT IN (SELECT symbol FROM counting)
)
