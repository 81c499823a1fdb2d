-- First barrier touched in the regular session, per ticker and day (exact decimal barriers).
WITH d AS (
  SELECT ticker, CAST(ts AS DATE) AS date, open FROM candles WHERE timeframe = 'daily'
), b AS (
  SELECT ticker, CAST(ts AS DATE) AS date, ts, high, low FROM candles
  WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 34200 AND 57600
), a AS (
  SELECT b.ticker, b.date,
         min(CASE WHEN b.high >= d.open * 1.005 THEN b.ts END) AS first_up_ts,
         min(CASE WHEN b.low <= d.open * 0.995 THEN b.ts END) AS first_down_ts
  FROM b JOIN d ON b.ticker = d.ticker AND b.date = d.date
  GROUP BY b.ticker, b.date
)
SELECT ticker, date, first_up_ts, first_down_ts,
       CAST(CASE WHEN first_up_ts IS NOT NULL AND (first_down_ts IS NULL OR first_up_ts < first_down_ts) THEN 2
                 WHEN first_down_ts IS NOT NULL AND (first_up_ts IS NULL OR first_down_ts < first_up_ts) THEN 0
                 ELSE 1 END AS INTEGER) AS move_status
FROM a
