-- Daily bars with same-day VIX and US10Y opens and closes.
SELECT c.ticker, CAST(c.ts AS DATE) AS date, c.open, c.high, c.low, c.close, c.volume,
       CAST(v.open AS DOUBLE) AS vix_open, CAST(v.close AS DOUBLE) AS vix_close,
       CAST(u.open AS DOUBLE) AS us10y_open, CAST(u.close AS DOUBLE) AS us10y_close
FROM candles c
LEFT JOIN candles v ON v.ticker = 'VIX' AND v.timeframe = 'daily' AND v.ts = c.ts
LEFT JOIN candles u ON u.ticker = 'US10Y' AND u.timeframe = 'daily' AND u.ts = c.ts
WHERE c.timeframe = 'daily'
