-- Per ticker, its daily bars dated 2024-01-01 through 2024-12-31 as ts-ordered arrays, with strict 20-, 50-
-- and 200-bar averages of close over that series; an average longer than the series is NULL as a whole.
WITH w AS (
  SELECT ticker, ts, open, high, low, close, volume FROM candles
  WHERE timeframe = 'daily' AND CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), m AS (
  SELECT *,
         CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
         END AS a20,
         CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
              THEN avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
         END AS a50,
         CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
              THEN avg(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
         END AS a200
  FROM w
)
SELECT ticker, list(ts ORDER BY ts) AS ts, list(open ORDER BY ts) AS open, list(high ORDER BY ts) AS high,
       list(low ORDER BY ts) AS low, list(close ORDER BY ts) AS close, list(volume ORDER BY ts) AS volume,
       CASE WHEN count(*) >= 20 THEN list(a20 ORDER BY ts) END AS ma20,
       CASE WHEN count(*) >= 50 THEN list(a50 ORDER BY ts) END AS ma50,
       CASE WHEN count(*) >= 200 THEN list(a200 ORDER BY ts) END AS ma200
FROM m GROUP BY ticker
