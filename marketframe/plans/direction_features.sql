-- Thirteen direction-model features and the close-above-open label per ticker and day (features non-NULL).
WITH d AS (
  SELECT ticker, ts, CAST(ts AS DATE) AS date, CAST(open AS DOUBLE) AS o, CAST(close AS DOUBLE) AS c,
         CASE WHEN close > open THEN 1 ELSE 0 END AS call_put
  FROM candles WHERE timeframe = 'daily'
), m AS (
  SELECT *,
         avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS ma9,
         avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
         count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
         stddev_samp(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20,
         lag(c) OVER (PARTITION BY ticker ORDER BY ts) AS prev_c
  FROM d
), p AS (
  SELECT *, (ma9 / lag(ma9) OVER w - 1) * 100 AS p9, (ma20 / lag(ma20) OVER w - 1) * 100 AS p20,
         ln(c / prev_c) AS r
  FROM m WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), s AS (
  SELECT *, p9 - lag(p9) OVER w AS s9,
         (3 * p20 + lag(p20, 1) OVER w - lag(p20, 2) OVER w - 3 * lag(p20, 3) OVER w) / 10 AS s20,
         CASE WHEN prev_c <> 0 THEN (o - prev_c) / prev_c * 100 END AS gap,
         CASE WHEN n20 = 20 AND sd20 <> 0 THEN (c - ma20) / (2 * sd20) END AS bb,
         CASE WHEN count(r) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
              THEN 100 * sqrt(252.0 / 5 * sum(r * r) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) END AS rv
  FROM p WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), pb AS (
  SELECT ticker, CAST(ts AS DATE) AS date, ts, CAST(close AS DOUBLE) AS c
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
  SELECT ticker, date, max(CASE WHEN rn = 1 THEN a9 END) AS pm_ma9, max(CASE WHEN rn = 1 THEN a20 END) AS pm_ma20,
         max(CASE WHEN rn = 1 THEN q9 END) - max(CASE WHEN rn = 2 THEN q9 END) AS pm9_slope,
         max(CASE WHEN rn = 1 THEN q20 END) - max(CASE WHEN rn = 2 THEN q20 END) AS pm20_slope
  FROM pm2 GROUP BY ticker, date
), macro AS (
  SELECT CAST(ts AS DATE) AS date,
         max(CASE WHEN ticker = 'VIX' THEN CAST(open AS DOUBLE) END) AS vix_open,
         max(CASE WHEN ticker = 'VIX' THEN CAST(close AS DOUBLE) END) AS vix_close,
         max(CASE WHEN ticker = 'US10Y' THEN CAST(open AS DOUBLE) END) AS us10y_open,
         max(CASE WHEN ticker = 'US10Y' THEN CAST(close AS DOUBLE) END) AS us10y_close
  FROM candles WHERE timeframe = 'daily' AND ticker IN ('VIX', 'US10Y') GROUP BY 1
), f AS (
  SELECT s.ticker, s.date, s.gap AS premarket_pct_change, s.s9 AS daily_ma9_slope, s.s20 AS daily_ma20_slope,
         pm.pm9_slope AS pm_ma9_slope, pm.pm20_slope AS pm_ma20_slope, s.bb AS bb_position,
         s.rv AS realized_volatility, macro.vix_open, macro.vix_close, macro.us10y_open, macro.us10y_close,
         pm.pm_ma9, pm.pm_ma20, CAST(s.call_put AS INTEGER) AS call_put
  FROM s JOIN pm ON s.ticker = pm.ticker AND s.date = pm.date
         JOIN macro ON s.date = macro.date
)
SELECT * FROM f
WHERE premarket_pct_change IS NOT NULL AND daily_ma9_slope IS NOT NULL AND daily_ma20_slope IS NOT NULL
  AND pm_ma9_slope IS NOT NULL AND pm_ma20_slope IS NOT NULL AND bb_position IS NOT NULL
  AND realized_volatility IS NOT NULL AND vix_open IS NOT NULL AND vix_close IS NOT NULL
  AND us10y_open IS NOT NULL AND us10y_close IS NOT NULL AND pm_ma9 IS NOT NULL AND pm_ma20 IS NOT NULL
