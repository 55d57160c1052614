-- Articles whose lower-cased text contains a listed phrase; matches in list order.
WITH @news,
hits AS (
    SELECT news_id, text,
           list_filter(['bullion', 'oro', 'rate path', 'EUR-USD'], lambda k: contains(lower(text), lower(k))) AS matched
    FROM news
)
SELECT news_id, text, matched FROM hits WHERE len(matched) > 0
