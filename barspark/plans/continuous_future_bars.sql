-- Daily regular-session bars of the front and second continuous series of every root (DuckDB dialect).
WITH c AS (SELECT DISTINCT ON (contract_id) root, contract_id, expiry FROM contracts WHERE contract_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY root ORDER BY expiry, contract_id) AS k FROM c),
t AS (SELECT DISTINCT ON (seq) * FROM contract_ticks WHERE ts IS NOT NULL AND price IS NOT NULL),
l AS (
  SELECT t.*, e.exchange AS known, e.open_min, e.close_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM t LEFT JOIN exchanges e ON split_part(t.root, ':', 1) = e.exchange
), reg AS (
  SELECT * FROM l
  WHERE known IS NULL OR (hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) >= open_min * 60
                          AND hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) < close_min * 60)
), pos AS (
  SELECT reg.*, (SELECT min(k) FROM ranked r WHERE r.root = reg.root AND r.expiry >= CAST(reg.local_ts AS DATE))
         AS first_live
  FROM reg
), picked AS (
  SELECT pos.*, d.depth FROM pos, (VALUES (1), (2)) AS d(depth)
  WHERE pos.contract_id = (SELECT r.contract_id FROM ranked r WHERE r.root = pos.root
                           AND r.k = pos.first_live + d.depth - 1)
)
SELECT root || CAST(depth AS VARCHAR) || '!' AS symbol, CAST(CAST(local_ts AS DATE) AS TIMESTAMP) AS datetime,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(coalesce(size, 0.0)) AS volume
FROM picked GROUP BY 1, 2
