-- Stored candles with the VIX daily series replaced by the parseable, complete rows of the history file.
SELECT ticker, timeframe, ts, open, high, low, close, volume FROM candles
WHERE NOT (ticker = 'VIX' AND timeframe = 'daily')
UNION ALL
SELECT 'VIX', 'daily', CAST(try_strptime("DATE", '%m/%d/%Y') AS TIMESTAMP),
       CAST(round(CAST("OPEN" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST("HIGH" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST("LOW" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(round(CAST("CLOSE" AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)),
       CAST(0 AS BIGINT)
FROM vix_history
WHERE try_strptime("DATE", '%m/%d/%Y') IS NOT NULL
  AND "OPEN" IS NOT NULL AND "HIGH" IS NOT NULL AND "LOW" IS NOT NULL AND "CLOSE" IS NOT NULL
