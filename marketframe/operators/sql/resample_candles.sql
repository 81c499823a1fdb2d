-- 5-minute candles rolled up to half-hour buckets.
SELECT ticker, '30min' AS timeframe,
       date_trunc('hour', ts) + CASE WHEN minute(ts) >= 30 THEN INTERVAL 30 MINUTE ELSE INTERVAL 0 MINUTE END AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume
FROM candles WHERE timeframe = '5min'
GROUP BY ALL
