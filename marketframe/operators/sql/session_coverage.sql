-- Stored pre-market and regular-session 5-minute bars per ticker and day against a full session (66 and 79 bars).
WITH b AS (
  SELECT ticker, CAST(ts AS DATE) AS date,
         count(*) FILTER (WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 14400 AND 34140) AS pm,
         count(*) FILTER (WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 34200 AND 57600) AS reg
  FROM candles WHERE timeframe = '5min' GROUP BY ALL
)
SELECT d.ticker, CAST(d.ts AS DATE) AS date, coalesce(b.pm, 0) AS premarket_bars, coalesce(b.reg, 0) AS session_bars,
       66 - coalesce(b.pm, 0) AS missing_premarket, 79 - coalesce(b.reg, 0) AS missing_session
FROM candles d LEFT JOIN b ON b.ticker = d.ticker AND b.date = CAST(d.ts AS DATE)
WHERE d.timeframe = 'daily'
