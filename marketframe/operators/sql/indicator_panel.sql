-- All daily indicators with default parameters, one row per daily bar.
WITH d AS (
  SELECT ticker, ts, CAST(ts AS DATE) AS date, close, CAST(open AS DOUBLE) AS o, CAST(close AS DOUBLE) AS c,
         CAST(high AS DOUBLE) AS h, CAST(low AS DOUBLE) AS l
  FROM candles WHERE timeframe = 'daily'
), m AS (
  SELECT *,
         avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS ma9,
         avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
         CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
              THEN avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma50,
         CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
              THEN avg(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS ma200,
         count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
         stddev_samp(c) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20,
         lag(c) OVER (PARTITION BY ticker ORDER BY ts) AS prev_c
  FROM d
), p AS (
  SELECT *, (ma9 / lag(ma9) OVER w - 1) * 100 AS p9, (ma20 / lag(ma20) OVER w - 1) * 100 AS p20,
         ln(c / prev_c) AS r,
         CASE WHEN prev_c IS NULL THEN h - l ELSE greatest(h - l, abs(h - prev_c), abs(l - prev_c)) END AS tr
  FROM m WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, date, close, ma9, ma20, ma50, ma200,
       p9 - lag(p9) OVER w AS ma9_slope,
       (3 * p20 + lag(p20, 1) OVER w - lag(p20, 2) OVER w - 3 * lag(p20, 3) OVER w) / 10 AS ma20_slope,
       CASE WHEN n20 = 20 AND sd20 <> 0 THEN (c - ma20) / (2 * sd20) END AS bb_position,
       CASE WHEN count(r) OVER w5 = 5 THEN 100 * sqrt(252.0 / 5 * sum(r * r) OVER w5) END AS realized_volatility,
       CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr,
       CASE WHEN prev_c <> 0 THEN (o - prev_c) / prev_c * 100 END AS premarket_pct_change
FROM p
WINDOW w AS (PARTITION BY ticker ORDER BY ts),
       w5 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
