-- over: best_contract
-- Each request's best contracts held to the close of the request ticker's daily bar on the request date:
-- exit value is intrinsic (no time left) and the return is exit value / premium - 1.
WITH closes AS (
  SELECT DISTINCT ticker, CAST(ts AS DATE) AS date, CAST(close AS DOUBLE) AS exit_spot
  FROM candles WHERE timeframe = 'daily'
), v AS (
  SELECT b.request_id, b.option_type, b.strike, b.premium,
         CASE WHEN b.option_type = 'call' THEN greatest(0.0, c.exit_spot - b.strike)
              ELSE greatest(0.0, b.strike - c.exit_spot) END AS exit_value
  FROM best_contract b
  JOIN market_requests m ON b.request_id = m.request_id
  JOIN closes c ON c.ticker = m.ticker AND c.date = m.date
)
SELECT request_id, option_type, strike, premium, exit_value, exit_value / premium - 1 AS "return" FROM v
