-- Flagship rows as aligned text, OHLC vector, label and time.
WITH @news, @bars, @flagship
SELECT news_id, text, [open, high, low, close] AS features, CAST(label AS INTEGER) AS label, news_ts AS timestamp FROM flag
