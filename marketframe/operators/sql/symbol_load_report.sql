-- One row for the registration run: resolved symbols that fit the registry, total requested, sorted failures.
WITH req AS (
  SELECT DISTINCT upper(trim(s)) AS requested
  FROM (SELECT unnest(regexp_split_to_array(symbols, '[,\s]+')) AS s FROM symbol_requests WHERE symbols IS NOT NULL)
  WHERE upper(trim(s)) <> ''
), cat AS (
  SELECT upper(symbol) AS requested, min({'symbol': symbol, 'name': name}) AS m
  FROM assets WHERE status = 'active' GROUP BY 1
), r AS (
  SELECT req.requested,
         req.requested IN ('VIX', 'US10Y', 'XSP')
         OR (m IS NOT NULL AND length(m.symbol) <= 10 AND coalesce(length(m.name), 0) <= 100) AS ok
  FROM req LEFT JOIN cat ON req.requested = cat.requested
)
SELECT count(*) FILTER (WHERE ok) AS success_count, count(*) AS total,
       coalesce(list_sort(list(requested) FILTER (WHERE NOT ok)), []) AS failed_symbols
FROM r
