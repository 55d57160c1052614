-- Oldest floor(N * 0.8) flagship rows train, the rest test.
WITH @news, @bars, @flagship
SELECT news_id, CASE WHEN row_number() OVER (ORDER BY news_ts, news_id) <= floor(count(*) OVER () * (1 - CAST(0.2 AS DOUBLE)))
                     THEN 'train' ELSE 'test' END AS split
FROM flag
