-- RSS items by pattern: complete documents of successful fetches, one row per <item>.
rss_docs AS (
    SELECT fetch_id, feed_url, body FROM rss_fetches
    WHERE http_status = 200 AND regexp_matches(body, '</rss>\s*$')
),
rss_item_text AS (
    SELECT d.fetch_id, d.feed_url, CAST(u.k AS INTEGER) AS pos, u.items[u.k + 1] AS item
    FROM (SELECT *, regexp_extract_all(body, '(?s)<item>(.*?)</item>', 1) AS items FROM rss_docs) d,
         LATERAL (SELECT d.items AS items, unnest(range(len(d.items))) AS k) u
),
rss_fields AS (
    SELECT fetch_id, feed_url, pos,
           regexp_extract(item, '(?s)<title>(.*?)</title>', 1) AS raw_title,
           regexp_extract(item, '(?s)<description>(.*?)</description>', 1) AS raw_description,
           regexp_extract(item, '(?s)<pubDate>(.*?)</pubDate>', 1) AS pub
    FROM rss_item_text
),
rss_decoded AS (
    SELECT fetch_id, feed_url, pos, pub,
           CASE WHEN regexp_full_match(raw_title, '(?s)<!\[CDATA\[(.*)\]\]>') THEN regexp_extract(raw_title, '(?s)<!\[CDATA\[(.*)\]\]>', 1)
                ELSE replace(replace(replace(replace(replace(raw_title, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS title,
           CASE WHEN regexp_full_match(raw_description, '(?s)<!\[CDATA\[(.*)\]\]>') THEN regexp_extract(raw_description, '(?s)<!\[CDATA\[(.*)\]\]>', 1)
                ELSE replace(replace(replace(replace(replace(raw_description, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS description
    FROM rss_fields
),
rss_items AS (
    SELECT fetch_id, pos,
           CASE
               WHEN regexp_full_match(pub, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT')
                   THEN try_strptime(pub, '%a, %d %b %Y %H:%M:%S GMT')
               WHEN regexp_full_match(pub, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4}')
                   THEN timezone('UTC', try_strptime(pub, '%a, %d %b %Y %H:%M:%S %z'))
               WHEN regexp_full_match(pub, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                   THEN timezone('UTC', try_cast(pub AS TIMESTAMPTZ))
           END AS pub_ts,
           title, description,
           regexp_replace(title || ' - ' || description,
                          '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text,
           feed_url AS source, CAST(NULL AS VARCHAR) AS url
    FROM rss_decoded
),
rss AS (SELECT * FROM rss_items WHERE pub_ts IS NOT NULL)
