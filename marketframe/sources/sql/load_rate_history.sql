-- Stored candles with the whole US10Y daily series replaced by the yield file (days without a value dropped).
SELECT ticker, timeframe, ts, open, high, low, close, volume FROM candles
WHERE NOT (ticker = 'US10Y' AND timeframe = 'daily')
UNION ALL
SELECT 'US10Y', 'daily', CAST("DATE" AS TIMESTAMP),
       CAST(round(CAST(DGS10 AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST(DGS10 AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST(DGS10 AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST(DGS10 AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(0 AS BIGINT)
FROM rate_history WHERE DGS10 IS NOT NULL
