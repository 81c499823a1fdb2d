-- Slope of the last two percent changes of the 9-row partial average of daily close.
WITH x AS (
  SELECT ticker, ts,
         avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS x
  FROM candles WHERE timeframe = 'daily'
), p AS (
  SELECT ticker, ts, (x / lag(x) OVER (PARTITION BY ticker ORDER BY ts) - 1) * 100 AS p FROM x
)
SELECT ticker, ts, p - lag(p) OVER (PARTITION BY ticker ORDER BY ts) AS slope FROM p
