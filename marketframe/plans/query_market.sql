-- Each registered symbol with a daily candle in 2024: how many, the first and the last date.
SELECT symbol, sector, count(*) AS bars, min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date
FROM candles JOIN symbols ON ticker = symbol
WHERE timeframe = 'daily' AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
GROUP BY symbol, sector
