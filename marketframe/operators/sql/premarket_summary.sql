-- Per ticker and day: last pre-market open, last averages and the mean of their last two percent changes.
WITH b AS (
  SELECT ticker, CAST(ts AS DATE) AS date, ts, CAST(open AS DOUBLE) AS o, CAST(close AS DOUBLE) AS c
  FROM candles
  WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 14400 AND 34140
), m AS (
  SELECT *,
         avg(c) OVER (PARTITION BY ticker, date ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS ma9,
         avg(c) OVER (PARTITION BY ticker, date ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
         row_number() OVER (PARTITION BY ticker, date ORDER BY ts DESC) AS rn
  FROM b
), p AS (
  SELECT *, (ma9 / lag(ma9) OVER w - 1) * 100 AS p9, (ma20 / lag(ma20) OVER w - 1) * 100 AS p20
  FROM m WINDOW w AS (PARTITION BY ticker, date ORDER BY ts)
)
SELECT ticker, date,
       max(CASE WHEN rn = 1 THEN o END) AS last_pm_open,
       max(CASE WHEN rn = 1 THEN ma9 END) AS pm_ma9,
       max(CASE WHEN rn = 1 THEN ma20 END) AS pm_ma20,
       avg(CASE WHEN rn <= 2 THEN p9 END) AS pm_ma9_slope,
       avg(CASE WHEN rn <= 2 THEN p20 END) AS pm_ma20_slope,
       count(*) AS bars
FROM p GROUP BY ticker, date
