-- VIX and US10Y daily opens and closes side by side per date.
SELECT CAST(ts AS DATE) AS date,
       max(CASE WHEN ticker = 'VIX' THEN CAST(open AS DOUBLE) END) AS vix_open,
       max(CASE WHEN ticker = 'VIX' THEN CAST(close AS DOUBLE) END) AS vix_close,
       max(CASE WHEN ticker = 'US10Y' THEN CAST(open AS DOUBLE) END) AS us10y_open,
       max(CASE WHEN ticker = 'US10Y' THEN CAST(close AS DOUBLE) END) AS us10y_close
FROM candles WHERE timeframe = 'daily' AND ticker IN ('VIX', 'US10Y')
GROUP BY 1
