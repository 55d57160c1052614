-- Labelling threshold per distinct landed interval.
SELECT DISTINCT interval,
       CASE WHEN interval IN ('1m', '5m', '15m', '60m', '1h') THEN CAST(0.0005 AS DOUBLE) ELSE CAST(0.002 AS DOUBLE) END AS threshold
FROM price_rows
