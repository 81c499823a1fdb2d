-- Every landed vendor row that cannot be stored, with the first failing reason.
WITH v AS (
  SELECT *, CASE timeframe WHEN 'five_min' THEN '5min' WHEN 'hour' THEN 'hourly' WHEN 'thirty_min' THEN '30min' ELSE timeframe END AS tf
  FROM vendor_bars
), versions AS (
  SELECT load_id, symbol, tf, "timestamp", count(*) AS n
  FROM (SELECT DISTINCT load_id, symbol, tf, "timestamp", open, high, low, close, volume, trade_count, vwap, landed_at FROM v)
  GROUP BY ALL
), c AS (
  SELECT v.*, versions.n,
         CASE WHEN v.open IS NULL OR v.high IS NULL OR v.low IS NULL OR v.close IS NULL OR v.volume IS NULL THEN 'null_field'
              WHEN length(v.symbol) > 10 THEN 'ticker_too_long'
              WHEN greatest(abs(round(CAST(v.open AS DECIMAL(38, 10)), 2)), abs(round(CAST(v.high AS DECIMAL(38, 10)), 2)),
                            abs(round(CAST(v.low AS DECIMAL(38, 10)), 2)), abs(round(CAST(v.close AS DECIMAL(38, 10)), 2))) >= 1000000 THEN 'price_overflow'
              WHEN versions.n > 1 THEN 'duplicate_key'
              WHEN v.symbol NOT IN (SELECT symbol FROM symbols) THEN 'unknown_symbol'
         END AS reason
  FROM v JOIN versions USING (load_id, symbol, tf, "timestamp")
)
SELECT load_id, symbol, tf AS timeframe, timezone('America/New_York', "timestamp") AS ts, reason
FROM c WHERE reason IS NOT NULL
