-- Close position in its 20-row Bollinger band (unclipped).
WITH s AS (
  SELECT ticker, ts, CAST(close AS DOUBLE) AS c,
         count(*) OVER w AS n, avg(CAST(close AS DOUBLE)) OVER w AS m, stddev_samp(CAST(close AS DOUBLE)) OVER w AS sd
  FROM candles WHERE timeframe = 'daily'
  WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, ts, CASE WHEN n = 20 AND sd <> 0 THEN (c - m) / (2 * sd) END AS bb_position FROM s
