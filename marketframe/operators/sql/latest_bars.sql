-- Per ticker, the newest 1000 five-minute bars of the four days up to its latest one (both ends inclusive),
-- numbered 1, 2, ... from the oldest.
WITH w AS (
  SELECT ticker, ts, open, high, low, close, volume FROM candles WHERE timeframe = '5min'
  QUALIFY ts >= max(ts) OVER (PARTITION BY ticker) - INTERVAL 4 DAY
), k AS (
  SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) <= 1000
)
SELECT ticker, ts, CAST(row_number() OVER (PARTITION BY ticker ORDER BY ts) AS INT) AS position,
       open, high, low, close, volume
FROM k
