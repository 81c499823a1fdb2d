-- Close-above-open label per daily bar.
SELECT ticker, CAST(ts AS DATE) AS date,
       CASE WHEN open = 0 THEN NULL ELSE (CAST(close AS DOUBLE) - CAST(open AS DOUBLE)) / CAST(open AS DOUBLE) * 100 END AS open_close_pct,
       CAST(CASE WHEN open <> 0 AND close > open THEN 1 ELSE 0 END AS INTEGER) AS call_put
FROM candles WHERE timeframe = 'daily'
