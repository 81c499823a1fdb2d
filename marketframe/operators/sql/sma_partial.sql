-- 9-row moving average of daily close accepting short windows.
SELECT ticker, ts, close,
       avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS sma
FROM candles WHERE timeframe = 'daily'
