-- over: best_contract
-- Each best contract sized for balances 1000, 4000, 10000 and 25000 at 25% risk:
-- contracts = max(1, floor(balance * 0.25 / (100 * premium))), position_size = contracts * 100 * premium.
WITH s AS (
  SELECT b.request_id, b.option_type, b.premium, bal.balance,
         CAST(greatest(1, coalesce(floor((bal.balance * 0.25) / (b.premium * 100.0)), 1)) AS BIGINT) AS contracts
  FROM best_contract b, (VALUES (1000.0::DOUBLE), (4000.0), (10000.0), (25000.0)) AS bal(balance)
)
SELECT request_id, option_type, balance, contracts, contracts * premium * 100.0 AS position_size FROM s
