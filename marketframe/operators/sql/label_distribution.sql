-- Monthly first-touch class counts per ticker.
WITH d AS (
  SELECT ticker, CAST(ts AS DATE) AS date, open FROM candles WHERE timeframe = 'daily'
), b AS (
  SELECT ticker, CAST(ts AS DATE) AS date, ts, high, low FROM candles
  WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 34200 AND 57600
), a AS (
  SELECT b.ticker, b.date,
         min(CASE WHEN b.high >= d.open * 1.005 THEN b.ts END) AS u,
         min(CASE WHEN b.low <= d.open * 0.995 THEN b.ts END) AS dn
  FROM b JOIN d ON b.ticker = d.ticker AND b.date = d.date
  GROUP BY b.ticker, b.date
), l AS (
  SELECT ticker, date,
         CASE WHEN u IS NOT NULL AND (dn IS NULL OR u < dn) THEN 2
              WHEN dn IS NOT NULL AND (u IS NULL OR dn < u) THEN 0 ELSE 1 END AS s
  FROM a
)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) FILTER (WHERE s = 0) AS down_days,
       count(*) FILTER (WHERE s = 1) AS neutral_days,
       count(*) FILTER (WHERE s = 2) AS up_days,
       count(*) AS days,
       count(*) FILTER (WHERE s = 2) / count(*) AS up_share
FROM l GROUP BY ALL
