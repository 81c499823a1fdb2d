-- over: option_chain
-- Per request and side, the strictly in-the-money strike nearest spot with 3.00 <= premium <= cap and
-- abs(breakeven - spot) / premium <= 0.15; the cap is the request's max_premium, 10 when NULL, none when 0.
WITH e AS (
  SELECT c.request_id, c.option_type, c.strike, c.premium, m.spot,
         CASE WHEN c.option_type = 'call' THEN c.strike + c.premium ELSE c.strike - c.premium END AS breakeven,
         CASE WHEN m.max_premium IS NULL THEN 10.0 WHEN m.max_premium = 0 THEN 'infinity'::DOUBLE
              ELSE m.max_premium END AS cap
  FROM option_chain c JOIN market_requests m ON c.request_id = m.request_id
), ok AS (
  SELECT * FROM e
  WHERE CASE WHEN option_type = 'call' THEN strike < spot ELSE strike > spot END
    AND premium >= 3.0 AND premium <= cap AND abs(breakeven - spot) / premium <= 0.15
), pick AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY request_id, option_type, spot ORDER BY abs(strike - spot)) = 1
)
SELECT request_id, option_type, strike, premium, breakeven,
       printf('%s %.0f at %.2f: nearest eligible in-the-money strike to spot %.2f, breakeven %.2f',
              option_type, strike, premium,
              CAST(round(CAST(spot AS DECIMAL(24, 8)), 2) AS DOUBLE),
              CAST(round(CAST(breakeven AS DECIMAL(24, 8)), 2) AS DOUBLE)) AS reason
FROM pick
