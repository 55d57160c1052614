-- Nearest bar of the symbol; on equal distance the earlier bar wins.
WITH @news, @bars,
both_sides AS (
    SELECT n.news_id, n.symbol, n.news_ts, p.bar_ts AS p_ts, p.close AS p_close, f.bar_ts AS f_ts, f.close AS f_close
    FROM news n
    ASOF LEFT JOIN hbars p ON n.symbol = p.symbol AND n.news_ts >= p.bar_ts
    ASOF LEFT JOIN hbars f ON n.symbol = f.symbol AND n.news_ts <= f.bar_ts
)
SELECT news_id, symbol, news_ts,
       CASE WHEN f_ts IS NULL OR (p_ts IS NOT NULL AND news_ts - p_ts <= f_ts - news_ts) THEN p_ts ELSE f_ts END AS bar_ts,
       CASE WHEN f_ts IS NULL OR (p_ts IS NOT NULL AND news_ts - p_ts <= f_ts - news_ts) THEN p_close ELSE f_close END AS close
FROM both_sides
