-- Per symbol, times within its period of searches that no counting response covers.
WITH @api,
held AS (
    SELECT o.response_id, timezone('UTC', r.window_from) AS lo, timezone('UTC', r.window_to) AS hi, o.symbol,
           coalesce(try_cast(json_extract_string(o.body, '$.totalResults') AS BIGINT), 0)
               > coalesce(json_array_length(o.body, '$.articles'), 0) AS cut
    FROM api_ok o JOIN api_responses r ON r.response_id = o.response_id
),
oldest AS (SELECT response_id, min(news_ts) AS t FROM api_dated GROUP BY response_id),
cover AS (
    SELECT h.symbol, CASE WHEN NOT h.cut THEN h.lo WHEN o.t > h.lo THEN o.t WHEN o.t <= h.lo THEN h.lo END AS a, h.hi AS b
    FROM held h LEFT JOIN oldest o ON o.response_id = h.response_id
),
covers AS (SELECT * FROM cover WHERE a < b),
period AS (
    SELECT symbol, timezone('UTC', min(window_from)) AS first, timezone('UTC', max(window_to)) AS last FROM api_responses GROUP BY symbol
),
starts AS (SELECT symbol, first AS t FROM period UNION SELECT symbol, b FROM covers)
SELECT s.symbol, s.t AS gap_from,
       coalesce((SELECT min(c.a) FROM covers c WHERE c.symbol = s.symbol AND c.a > s.t), p.last) AS gap_to
FROM starts s JOIN period p ON p.symbol = s.symbol
WHERE s.t < p.last AND NOT EXISTS (SELECT 1 FROM covers c WHERE c.symbol = s.symbol AND c.a <= s.t AND s.t < c.b)
