-- One-day chains for every ticker and day from stored opens, VIX and yield opens.
WITH m AS (SELECT c.ticker, CAST(c.ts AS DATE) AS date, CAST(c.open AS DOUBLE) AS s, CAST(v.open AS DOUBLE) / 100 AS sig,
         CAST(u.open AS DOUBLE) / 100 AS r
  FROM candles c
  JOIN candles v ON v.ticker = 'VIX' AND v.timeframe = 'daily' AND v.ts = c.ts
  JOIN candles u ON u.ticker = 'US10Y' AND u.timeframe = 'daily' AND u.ts = c.ts
  WHERE c.timeframe = 'daily' AND c.ticker NOT IN ('VIX', 'US10Y') AND v.open > 0 AND c.open <> 0),
k AS (
  SELECT ticker, date, s, sig, r, 'call' AS option_type, CAST(floor(s) + o AS DOUBLE) AS strike FROM m, range(-22, 21) AS g(o)
  UNION ALL
  SELECT ticker, date, s, sig, r, 'put' AS option_type, CAST(ceil(s) + o AS DOUBLE) AS strike FROM m, range(-20, 23) AS g(o)
), d AS (
  SELECT *, 1.0 / 252 AS t, CASE WHEN s > 0 AND strike > 0 AND (1.0 / 252) > 0 AND sig > 0 THEN (ln(s / strike) + (r + sig * sig / 2) * (1.0 / 252)) / (sig * sqrt((1.0 / 252))) END AS d1 FROM k
), d2 AS (
  SELECT *, d1 - sig * sqrt(t) AS d2 FROM d
), p AS (
  SELECT *, CASE WHEN s IS NULL OR strike IS NULL OR sig IS NULL OR r IS NULL THEN NULL WHEN NOT (s > 0 AND strike > 0 AND t > 0 AND sig > 0) THEN 0.0 ELSE greatest(0.0, CASE WHEN option_type = 'call' THEN (s * (CASE WHEN d1 > 0 THEN 1.0 - (CASE WHEN abs(d1) > 37.0 THEN 0.0 WHEN abs(d1) < 7.07106781186547 THEN exp(-abs(d1) * abs(d1) / 2) * ((((((0.0352624965998911 * abs(d1) + 0.700383064443688) * abs(d1) + 6.37396220353165) * abs(d1) + 33.912866078383) * abs(d1) + 112.079291497871) * abs(d1) + 221.213596169931) * abs(d1) + 220.206867912376) / (((((((0.0883883476483184 * abs(d1) + 1.75566716318264) * abs(d1) + 16.064177579207) * abs(d1) + 86.7807322029461) * abs(d1) + 296.564248779674) * abs(d1) + 637.333633378831) * abs(d1) + 793.826512519948) * abs(d1) + 440.413735824752) ELSE exp(-abs(d1) * abs(d1) / 2) / (abs(d1) + 1.0 / (abs(d1) + 2.0 / (abs(d1) + 3.0 / (abs(d1) + 4.0 / (abs(d1) + 0.65))))) / 2.506628274631 END) ELSE (CASE WHEN abs(d1) > 37.0 THEN 0.0 WHEN abs(d1) < 7.07106781186547 THEN exp(-abs(d1) * abs(d1) / 2) * ((((((0.0352624965998911 * abs(d1) + 0.700383064443688) * abs(d1) + 6.37396220353165) * abs(d1) + 33.912866078383) * abs(d1) + 112.079291497871) * abs(d1) + 221.213596169931) * abs(d1) + 220.206867912376) / (((((((0.0883883476483184 * abs(d1) + 1.75566716318264) * abs(d1) + 16.064177579207) * abs(d1) + 86.7807322029461) * abs(d1) + 296.564248779674) * abs(d1) + 637.333633378831) * abs(d1) + 793.826512519948) * abs(d1) + 440.413735824752) ELSE exp(-abs(d1) * abs(d1) / 2) / (abs(d1) + 1.0 / (abs(d1) + 2.0 / (abs(d1) + 3.0 / (abs(d1) + 4.0 / (abs(d1) + 0.65))))) / 2.506628274631 END) END) - strike * exp(-r * t) * (CASE WHEN d2 > 0 THEN 1.0 - (CASE WHEN abs(d2) > 37.0 THEN 0.0 WHEN abs(d2) < 7.07106781186547 THEN exp(-abs(d2) * abs(d2) / 2) * ((((((0.0352624965998911 * abs(d2) + 0.700383064443688) * abs(d2) + 6.37396220353165) * abs(d2) + 33.912866078383) * abs(d2) + 112.079291497871) * abs(d2) + 221.213596169931) * abs(d2) + 220.206867912376) / (((((((0.0883883476483184 * abs(d2) + 1.75566716318264) * abs(d2) + 16.064177579207) * abs(d2) + 86.7807322029461) * abs(d2) + 296.564248779674) * abs(d2) + 637.333633378831) * abs(d2) + 793.826512519948) * abs(d2) + 440.413735824752) ELSE exp(-abs(d2) * abs(d2) / 2) / (abs(d2) + 1.0 / (abs(d2) + 2.0 / (abs(d2) + 3.0 / (abs(d2) + 4.0 / (abs(d2) + 0.65))))) / 2.506628274631 END) ELSE (CASE WHEN abs(d2) > 37.0 THEN 0.0 WHEN abs(d2) < 7.07106781186547 THEN exp(-abs(d2) * abs(d2) / 2) * ((((((0.0352624965998911 * abs(d2) + 0.700383064443688) * abs(d2) + 6.37396220353165) * abs(d2) + 33.912866078383) * abs(d2) + 112.079291497871) * abs(d2) + 221.213596169931) * abs(d2) + 220.206867912376) / (((((((0.0883883476483184 * abs(d2) + 1.75566716318264) * abs(d2) + 16.064177579207) * abs(d2) + 86.7807322029461) * abs(d2) + 296.564248779674) * abs(d2) + 637.333633378831) * abs(d2) + 793.826512519948) * abs(d2) + 440.413735824752) ELSE exp(-abs(d2) * abs(d2) / 2) / (abs(d2) + 1.0 / (abs(d2) + 2.0 / (abs(d2) + 3.0 / (abs(d2) + 4.0 / (abs(d2) + 0.65))))) / 2.506628274631 END) END)) ELSE (strike * exp(-r * t) * (CASE WHEN -d2 > 0 THEN 1.0 - (CASE WHEN abs(-d2) > 37.0 THEN 0.0 WHEN abs(-d2) < 7.07106781186547 THEN exp(-abs(-d2) * abs(-d2) / 2) * ((((((0.0352624965998911 * abs(-d2) + 0.700383064443688) * abs(-d2) + 6.37396220353165) * abs(-d2) + 33.912866078383) * abs(-d2) + 112.079291497871) * abs(-d2) + 221.213596169931) * abs(-d2) + 220.206867912376) / (((((((0.0883883476483184 * abs(-d2) + 1.75566716318264) * abs(-d2) + 16.064177579207) * abs(-d2) + 86.7807322029461) * abs(-d2) + 296.564248779674) * abs(-d2) + 637.333633378831) * abs(-d2) + 793.826512519948) * abs(-d2) + 440.413735824752) ELSE exp(-abs(-d2) * abs(-d2) / 2) / (abs(-d2) + 1.0 / (abs(-d2) + 2.0 / (abs(-d2) + 3.0 / (abs(-d2) + 4.0 / (abs(-d2) + 0.65))))) / 2.506628274631 END) ELSE (CASE WHEN abs(-d2) > 37.0 THEN 0.0 WHEN abs(-d2) < 7.07106781186547 THEN exp(-abs(-d2) * abs(-d2) / 2) * ((((((0.0352624965998911 * abs(-d2) + 0.700383064443688) * abs(-d2) + 6.37396220353165) * abs(-d2) + 33.912866078383) * abs(-d2) + 112.079291497871) * abs(-d2) + 221.213596169931) * abs(-d2) + 220.206867912376) / (((((((0.0883883476483184 * abs(-d2) + 1.75566716318264) * abs(-d2) + 16.064177579207) * abs(-d2) + 86.7807322029461) * abs(-d2) + 296.564248779674) * abs(-d2) + 637.333633378831) * abs(-d2) + 793.826512519948) * abs(-d2) + 440.413735824752) ELSE exp(-abs(-d2) * abs(-d2) / 2) / (abs(-d2) + 1.0 / (abs(-d2) + 2.0 / (abs(-d2) + 3.0 / (abs(-d2) + 4.0 / (abs(-d2) + 0.65))))) / 2.506628274631 END) END) - s * (CASE WHEN -d1 > 0 THEN 1.0 - (CASE WHEN abs(-d1) > 37.0 THEN 0.0 WHEN abs(-d1) < 7.07106781186547 THEN exp(-abs(-d1) * abs(-d1) / 2) * ((((((0.0352624965998911 * abs(-d1) + 0.700383064443688) * abs(-d1) + 6.37396220353165) * abs(-d1) + 33.912866078383) * abs(-d1) + 112.079291497871) * abs(-d1) + 221.213596169931) * abs(-d1) + 220.206867912376) / (((((((0.0883883476483184 * abs(-d1) + 1.75566716318264) * abs(-d1) + 16.064177579207) * abs(-d1) + 86.7807322029461) * abs(-d1) + 296.564248779674) * abs(-d1) + 637.333633378831) * abs(-d1) + 793.826512519948) * abs(-d1) + 440.413735824752) ELSE exp(-abs(-d1) * abs(-d1) / 2) / (abs(-d1) + 1.0 / (abs(-d1) + 2.0 / (abs(-d1) + 3.0 / (abs(-d1) + 4.0 / (abs(-d1) + 0.65))))) / 2.506628274631 END) ELSE (CASE WHEN abs(-d1) > 37.0 THEN 0.0 WHEN abs(-d1) < 7.07106781186547 THEN exp(-abs(-d1) * abs(-d1) / 2) * ((((((0.0352624965998911 * abs(-d1) + 0.700383064443688) * abs(-d1) + 6.37396220353165) * abs(-d1) + 33.912866078383) * abs(-d1) + 112.079291497871) * abs(-d1) + 221.213596169931) * abs(-d1) + 220.206867912376) / (((((((0.0883883476483184 * abs(-d1) + 1.75566716318264) * abs(-d1) + 16.064177579207) * abs(-d1) + 86.7807322029461) * abs(-d1) + 296.564248779674) * abs(-d1) + 637.333633378831) * abs(-d1) + 793.826512519948) * abs(-d1) + 440.413735824752) ELSE exp(-abs(-d1) * abs(-d1) / 2) / (abs(-d1) + 1.0 / (abs(-d1) + 2.0 / (abs(-d1) + 3.0 / (abs(-d1) + 4.0 / (abs(-d1) + 0.65))))) / 2.506628274631 END) END)) END) END AS price FROM d2
)
SELECT ticker, date, option_type, strike, price, round_even(1.05 * price, 2) AS premium FROM p
