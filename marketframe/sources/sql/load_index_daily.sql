-- Stored candles with every finance-library series (^XSP as XSP, ^TNX as US10Y) replaced by its file rows.
WITH f AS (
  SELECT DISTINCT CASE symbol WHEN '^XSP' THEN 'XSP' WHEN '^TNX' THEN 'US10Y' ELSE symbol END AS ticker,
         "Date", "Open", "High", "Low", "Close", "Volume"
  FROM index_daily
)
SELECT ticker, timeframe, ts, open, high, low, close, volume FROM candles
WHERE NOT (timeframe = 'daily' AND ticker IN (SELECT ticker FROM f))
UNION ALL
SELECT ticker, 'daily', CAST("Date" AS TIMESTAMP),
       CAST(round(CAST("Open" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST("High" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST("Low" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST("Close" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       coalesce("Volume", 0)
FROM f
