-- Front-series futures ticks: the first contract of the root with expiry on or after the local date (DuckDB dialect).
WITH c AS (SELECT DISTINCT ON (contract_id) root, contract_id, expiry FROM contracts WHERE contract_id IS NOT NULL),
t AS (SELECT DISTINCT ON (seq) * FROM contract_ticks WHERE ts IS NOT NULL AND price IS NOT NULL),
l AS (
  SELECT t.*, CAST(timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS DATE) AS d
  FROM t LEFT JOIN exchanges e ON split_part(t.root, ':', 1) = e.exchange
)
SELECT l.root || '1!' AS symbol, l.root, l.contract_id, l.seq, l.ts, l.price, l.size
FROM l
WHERE l.contract_id = (SELECT c.contract_id FROM c WHERE c.root = l.root AND c.expiry >= l.d
                       ORDER BY c.expiry, c.contract_id LIMIT 1)
