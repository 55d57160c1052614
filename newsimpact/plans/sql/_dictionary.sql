-- Keyword dictionary: trimmed, case-folded phrases per instrument; an instrument without any uses its symbol.
kw_clean AS (
    SELECT DISTINCT
        upper(regexp_replace(symbol, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS symbol,
        lower(regexp_replace(keyword, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS keyword
    FROM keyword_map
),
kw_known AS (SELECT k.symbol, k.keyword FROM kw_clean k WHERE k.keyword <> '' AND k.symbol IN (SELECT symbol FROM instruments)),
dictionary AS (
    SELECT symbol, keyword FROM kw_known
    UNION
    SELECT symbol, lower(symbol) FROM instruments WHERE symbol NOT IN (SELECT symbol FROM kw_known)
),
rss_tags AS (
    SELECT r.fetch_id, r.pos, d.symbol, d.keyword FROM rss r JOIN dictionary d ON contains(lower(r.text), d.keyword)
)
