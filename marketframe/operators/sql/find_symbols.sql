-- The whole registry, ordered by symbol.
SELECT symbol, name, sector, is_active, created_at, updated_at FROM symbols ORDER BY symbol
