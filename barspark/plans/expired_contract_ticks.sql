-- Futures ticks on unknown, misfiled or expired contracts, first problem only (DuckDB dialect).
WITH c AS (SELECT DISTINCT ON (contract_id) root, contract_id, expiry FROM contracts WHERE contract_id IS NOT NULL),
t AS (SELECT DISTINCT * FROM contract_ticks),
l AS (
  SELECT t.*, CAST(timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS DATE) AS d
  FROM t LEFT JOIN exchanges e ON split_part(t.root, ':', 1) = e.exchange
), j AS (
  SELECT l.seq, l.root, l.contract_id, l.ts, c.expiry,
         CASE WHEN c.contract_id IS NULL THEN 'unknown_contract'
              WHEN c.root <> l.root THEN 'root_mismatch'
              WHEN l.ts IS NOT NULL AND l.d > c.expiry THEN 'after_expiry' END AS problem
  FROM l LEFT JOIN c ON l.contract_id = c.contract_id
)
SELECT * FROM j WHERE problem IS NOT NULL
