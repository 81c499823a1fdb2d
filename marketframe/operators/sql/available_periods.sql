-- Months holding data per ticker and timeframe.
SELECT ticker, timeframe, CAST(date_trunc('month', ts) AS DATE) AS period, count(*) AS bars
FROM candles GROUP BY ALL
