-- Request price: same-day open, else the latest earlier close.
SELECT r.request_id,
       COALESCE(s.open, p.close) AS price,
       CASE WHEN s.open IS NOT NULL THEN r.date ELSE CAST(p.ts AS DATE) END AS source_date
FROM market_requests r
LEFT JOIN candles s ON s.timeframe = 'daily' AND s.ticker = r.ticker AND CAST(s.ts AS DATE) = r.date
LEFT JOIN LATERAL (
  SELECT close, ts FROM candles c
  WHERE c.timeframe = 'daily' AND c.ticker = r.ticker AND CAST(c.ts AS DATE) < r.date
  ORDER BY ts DESC LIMIT 1
) p ON TRUE
