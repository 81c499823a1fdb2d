-- Landed bars per unregistered symbol.
SELECT symbol, count(*) AS rows, count(DISTINCT load_id) AS loads, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM vendor_bars WHERE symbol NOT IN (SELECT symbol FROM symbols) GROUP BY symbol
