-- Clean upper-case symbols per request.
SELECT DISTINCT request_id, upper(trim(s)) AS symbol
FROM (SELECT request_id, unnest(regexp_split_to_array(symbols, '[,\s]+')) AS s FROM symbol_requests WHERE symbols IS NOT NULL)
WHERE upper(trim(s)) <> ''
