-- Regular-session 5-minute bars with their trading date.
SELECT ticker, ts, CAST(ts AS DATE) AS date, open, high, low, close, volume
FROM candles
WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 34200 AND 57600
