-- Roll calendar for depths 1 and 2 from positional lags over each root's contracts (DuckDB dialect).
WITH c AS (SELECT DISTINCT ON (contract_id) root, contract_id, expiry FROM contracts WHERE contract_id IS NOT NULL),
o AS (
  SELECT root, contract_id, expiry,
         lag(expiry, 1) OVER w AS lag1, lag(expiry, 2) OVER w AS lag2
  FROM c WINDOW w AS (PARTITION BY root ORDER BY expiry, contract_id)
)
SELECT root, 1 AS depth, root || '1!' AS symbol, contract_id, lag1 + 1 AS first_date, expiry AS last_date
FROM o WHERE lag1 IS NULL OR lag1 < expiry
UNION ALL
SELECT root, 2, root || '2!', contract_id, lag2 + 1, lag1
FROM o WHERE lag1 IS NOT NULL AND (lag2 IS NULL OR lag2 < lag1)
