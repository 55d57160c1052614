-- One row per dated article of every successful search-API response.
WITH ok AS (
    SELECT response_id, symbol, body FROM api_responses
    WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.status') = 'ok'
      AND json_array_length(body, '$.articles') > 0
),
arts AS (
    SELECT o.response_id, o.symbol, u.pos, json_extract(o.body, '$.articles[' || u.pos || ']') AS a
    FROM ok o, LATERAL (SELECT unnest(range(CAST(json_array_length(o.body, '$.articles') AS BIGINT))) AS pos) u
),
typed AS (
    SELECT response_id, CAST(pos AS INTEGER) AS pos, symbol, json_extract_string(a, '$.publishedAt') AS pub,
           json_extract_string(a, '$.title') AS title, json_extract_string(a, '$.description') AS description,
           json_extract_string(a, '$.content') AS content, json_extract_string(a, '$.url') AS url,
           json_extract_string(a, '$.author') AS author, json_extract_string(a, '$.source.name') AS source
    FROM arts
)
SELECT response_id, pos, symbol,
       CASE WHEN regexp_full_match(pub, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
            THEN timezone('UTC', try_cast(pub AS TIMESTAMPTZ)) END AS published_at,
       title, description, content, url, author, source
FROM typed
WHERE published_at IS NOT NULL
