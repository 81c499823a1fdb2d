-- Annualized 5-return realized volatility of daily closes.
WITH r AS (
  SELECT ticker, ts, ln(CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS DOUBLE)) AS r
  FROM candles WHERE timeframe = 'daily'
)
SELECT ticker, ts,
       CASE WHEN count(r) OVER w = 5 THEN 100 * sqrt(252.0 / 5 * sum(r * r) OVER w) END AS realized_volatility
FROM r
WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
