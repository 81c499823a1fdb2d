-- Pre-market 9- and 20-bar averages restarting each day.
SELECT ticker, ts, CAST(ts AS DATE) AS date,
       avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS pm_ma9,
       avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS pm_ma20
FROM candles
WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 14400 AND 34140
