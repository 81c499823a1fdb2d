-- Latest strict 9- and 20-bar averages from recent daily (60 days) and 5-minute (4 days) bars.
WITH r AS (
  SELECT ticker, timeframe, CAST(close AS DOUBLE) AS c,
         row_number() OVER (PARTITION BY ticker, timeframe ORDER BY ts DESC) AS rn
  FROM candles
  WHERE ts <= TIMESTAMP '2024-12-31 20:00:00'
    AND ((timeframe = 'daily' AND ts >= TIMESTAMP '2024-11-01 20:00:00')
      OR (timeframe = '5min' AND ts >= TIMESTAMP '2024-12-27 20:00:00'))
)
SELECT ticker,
       CASE WHEN count(*) FILTER (WHERE timeframe = 'daily' AND rn <= 9) = 9 THEN avg(c) FILTER (WHERE timeframe = 'daily' AND rn <= 9) END AS daily_ma9,
       CASE WHEN count(*) FILTER (WHERE timeframe = 'daily' AND rn <= 20) = 20 THEN avg(c) FILTER (WHERE timeframe = 'daily' AND rn <= 20) END AS daily_ma20,
       CASE WHEN count(*) FILTER (WHERE timeframe = '5min' AND rn <= 9) = 9 THEN avg(c) FILTER (WHERE timeframe = '5min' AND rn <= 9) END AS intraday_ma9,
       CASE WHEN count(*) FILTER (WHERE timeframe = '5min' AND rn <= 20) = 20 THEN avg(c) FILTER (WHERE timeframe = '5min' AND rn <= 20) END AS intraday_ma20
FROM r GROUP BY ticker
