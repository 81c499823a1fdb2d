-- Latest VIX and 10-year yield ticks side by side; no row until both have a price.
WITH t AS (SELECT * FROM index_ticks WHERE price IS NOT NULL),
v AS (SELECT price, ts FROM t WHERE ticker = '^VIX' ORDER BY ts DESC, price DESC LIMIT 1),
r AS (SELECT price, ts FROM t WHERE ticker = '^TNX' ORDER BY ts DESC, price DESC LIMIT 1)
SELECT v.price AS vix_price, v.ts AS vix_ts, r.price AS us10y_price, r.ts AS us10y_ts FROM v, r
