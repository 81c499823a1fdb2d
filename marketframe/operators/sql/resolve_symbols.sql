-- Requested symbols resolved against built-ins and active catalogue assets.
WITH req AS (
  SELECT DISTINCT upper(trim(s)) AS requested
  FROM (SELECT unnest(regexp_split_to_array(symbols, '[,\s]+')) AS s FROM symbol_requests WHERE symbols IS NOT NULL)
  WHERE upper(trim(s)) <> ''
), built AS (
  SELECT * FROM (VALUES ('VIX', 'CBOE Volatility Index', 'Volatility'),
                        ('US10Y', 'US 10-Year Treasury Note', 'Bonds'),
                        ('XSP', 'S&P 500 Index Mini', 'Equity')) AS t(b_symbol, b_name, b_sector)
), cat AS (
  SELECT upper(symbol) AS requested, min({'symbol': symbol, 'name': name}) AS m
  FROM assets WHERE status = 'active' GROUP BY 1
)
SELECT req.requested,
       (b_symbol IS NOT NULL OR m IS NOT NULL) AS resolved,
       CASE WHEN b_symbol IS NOT NULL THEN b_symbol WHEN m IS NOT NULL THEN m.symbol END AS symbol,
       CASE WHEN b_symbol IS NOT NULL THEN b_name WHEN m IS NOT NULL THEN m.name END AS name,
       CASE WHEN b_symbol IS NOT NULL THEN b_sector WHEN m IS NOT NULL THEN 'Unknown' END AS sector,
       CASE WHEN b_symbol IS NOT NULL OR m IS NOT NULL THEN TRUE END AS is_active
FROM req LEFT JOIN built ON req.requested = built.b_symbol LEFT JOIN cat ON req.requested = cat.requested
