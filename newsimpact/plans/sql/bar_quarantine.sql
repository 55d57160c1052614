-- Landed bar lines that are not bars, with the first failing reason: time, ticker, then price.
WITH @bars
SELECT t.ticker, t.interval, t.Datetime, t.raw_open AS Open, t.raw_high AS High, t.raw_low AS Low,
       t.raw_close AS Close, t.raw_volume AS Volume,
       CASE WHEN t.bar_ts IS NULL THEN 'time' WHEN i.ticker IS NULL THEN 'ticker' ELSE 'price' END AS reason
FROM bars_typed t
LEFT JOIN (SELECT DISTINCT ticker FROM instruments) i ON i.ticker = t.ticker
WHERE t.bar_ts IS NULL OR i.ticker IS NULL
   OR NOT coalesce(isfinite(t.open) AND isfinite(t.high) AND isfinite(t.low) AND isfinite(t.close), false)
