-- True range and its plain 14-row average.
WITH t AS (
  SELECT ticker, ts,
         CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY ts) IS NULL THEN CAST(high AS DOUBLE) - CAST(low AS DOUBLE)
              ELSE greatest(CAST(high AS DOUBLE) - CAST(low AS DOUBLE),
                            abs(CAST(high AS DOUBLE) - CAST(lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS DOUBLE)),
                            abs(CAST(low AS DOUBLE) - CAST(lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS DOUBLE))) END AS true_range
  FROM candles WHERE timeframe = 'daily'
)
SELECT ticker, ts, true_range,
       CASE WHEN count(true_range) OVER w = 14 THEN avg(true_range) OVER w END AS atr
FROM t
WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
