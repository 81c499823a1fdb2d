-- 9-row moving average of daily close, NULL until 9 rows exist.
SELECT ticker, ts, close,
       CASE WHEN count(*) OVER w = 9 THEN avg(CAST(close AS DOUBLE)) OVER w END AS sma
FROM candles WHERE timeframe = 'daily'
WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)
