-- Nine touch-model features and the first-touch label per ticker and day (all non-NULL).
WITH d AS (
  SELECT ticker, ts, CAST(ts AS DATE) AS date, CAST(open AS DOUBLE) AS o, CAST(close AS DOUBLE) AS c
  FROM candles WHERE timeframe = 'daily'
), m AS (
  SELECT *,
         avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS ma9,
         avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
         lag(c) OVER (PARTITION BY ticker ORDER BY ts) AS prev_c
  FROM d
), p AS (
  SELECT *, (ma9 / lag(ma9) OVER w - 1) * 100 AS p9, (ma20 / lag(ma20) OVER w - 1) * 100 AS p20
  FROM m WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), s AS (
  SELECT *, p9 - lag(p9) OVER w AS s9,
         (3 * p20 + lag(p20, 1) OVER w - lag(p20, 2) OVER w - 3 * lag(p20, 3) OVER w) / 10 AS s20,
         CASE WHEN prev_c <> 0 THEN (o - prev_c) / prev_c * 100 END AS gap
  FROM p WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), pb AS (
  SELECT ticker, CAST(ts AS DATE) AS date, ts, CAST(open AS DOUBLE) AS o, CAST(close AS DOUBLE) AS c
  FROM candles
  WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 14400 AND 34140
), pm1 AS (
  SELECT *,
         avg(c) OVER (PARTITION BY ticker, date ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS a9,
         avg(c) OVER (PARTITION BY ticker, date ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
         row_number() OVER (PARTITION BY ticker, date ORDER BY ts DESC) AS rn
  FROM pb
), pm2 AS (
  SELECT *, (a9 / lag(a9) OVER w - 1) * 100 AS q9, (a20 / lag(a20) OVER w - 1) * 100 AS q20
  FROM pm1 WINDOW w AS (PARTITION BY ticker, date ORDER BY ts)
), pm AS (
  SELECT ticker, date, max(CASE WHEN rn = 1 THEN o END) AS last_open, max(CASE WHEN rn = 1 THEN a9 END) AS pm_ma9,
         max(CASE WHEN rn = 1 THEN a20 END) AS pm_ma20, avg(CASE WHEN rn <= 2 THEN q9 END) AS pm9_slope,
         avg(CASE WHEN rn <= 2 THEN q20 END) AS pm20_slope
  FROM pm2 GROUP BY ticker, date
), rb AS (
  SELECT ticker, CAST(ts AS DATE) AS date, ts, high, low FROM candles
  WHERE timeframe = '5min' AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 34200 AND 57600
), t AS (
  SELECT rb.ticker, rb.date,
         min(CASE WHEN rb.high >= dd.open * 1.005 THEN rb.ts END) AS u,
         min(CASE WHEN rb.low <= dd.open * 0.995 THEN rb.ts END) AS dn
  FROM rb JOIN (SELECT ticker, CAST(ts AS DATE) AS date, open FROM candles WHERE timeframe = 'daily') dd
    ON rb.ticker = dd.ticker AND rb.date = dd.date
  GROUP BY rb.ticker, rb.date
), lab AS (
  SELECT ticker, date, CAST(CASE WHEN u IS NOT NULL AND (dn IS NULL OR u < dn) THEN 2
                                 WHEN dn IS NOT NULL AND (u IS NULL OR dn < u) THEN 0 ELSE 1 END AS INTEGER) AS move_status
  FROM t
), f AS (
  SELECT s.ticker, s.date, s.gap AS premarket_pct_change,
         (pm.pm_ma9 / pm.last_open - 1) * 100 AS last_pm_9ma_diff,
         (pm.pm_ma20 / pm.last_open - 1) * 100 AS last_pm_20ma_diff,
         (s.ma9 / pm.last_open - 1) * 100 AS daily_9ma_diff,
         (s.ma20 / pm.last_open - 1) * 100 AS daily_20ma_diff,
         s.s9 AS daily_ma9_slope, s.s20 AS daily_ma20_slope,
         pm.pm9_slope AS pm_ma9_slope, pm.pm20_slope AS pm_ma20_slope, lab.move_status
  FROM s JOIN pm ON s.ticker = pm.ticker AND s.date = pm.date
         JOIN lab ON s.ticker = lab.ticker AND s.date = lab.date
)
SELECT * FROM f
WHERE premarket_pct_change IS NOT NULL AND last_pm_9ma_diff IS NOT NULL AND last_pm_20ma_diff IS NOT NULL
  AND daily_9ma_diff IS NOT NULL AND daily_20ma_diff IS NOT NULL AND daily_ma9_slope IS NOT NULL
  AND daily_ma20_slope IS NOT NULL AND pm_ma9_slope IS NOT NULL AND pm_ma20_slope IS NOT NULL
