-- Percent gap from the previous daily close to the open.
SELECT ticker, CAST(ts AS DATE) AS date,
       CASE WHEN lag(close) OVER w = 0 THEN NULL
            ELSE (CAST(open AS DOUBLE) - CAST(lag(close) OVER w AS DOUBLE)) / CAST(lag(close) OVER w AS DOUBLE) * 100 END
         AS premarket_pct_change
FROM candles WHERE timeframe = 'daily'
WINDOW w AS (PARTITION BY ticker ORDER BY ts)
