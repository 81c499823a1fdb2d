-- over: option_chain, best_contract
-- Per request and side, the chain's strike at spot - 6 (calls) or spot + 6 (puts), rounded half to even,
-- whatever its premium; else the nearest eligible strike.
WITH t AS (
  SELECT c.request_id, c.option_type, c.strike, c.premium,
         CASE WHEN c.option_type = 'call' THEN round_even(m.spot - 6, 0) ELSE round_even(m.spot + 6, 0) END AS target
  FROM option_chain c JOIN market_requests m ON c.request_id = m.request_id
), hit AS (
  SELECT DISTINCT request_id, option_type, strike, premium FROM t WHERE strike = target
), sides AS (
  SELECT DISTINCT request_id, option_type FROM option_chain
)
SELECT s.request_id, s.option_type, coalesce(h.strike, b.strike) AS strike, coalesce(h.premium, b.premium) AS premium,
       CASE WHEN h.strike IS NOT NULL THEN 'offset' ELSE 'fallback' END AS source
FROM sides s
LEFT JOIN hit h ON s.request_id = h.request_id AND s.option_type = h.option_type
LEFT JOIN best_contract b ON s.request_id = b.request_id AND s.option_type = b.option_type
WHERE h.strike IS NOT NULL OR b.strike IS NOT NULL
