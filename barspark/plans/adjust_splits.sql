-- Valid ticks restated in post-split units with a correlated product of later ratios (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT t.*, CAST(timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS DATE) AS d
  FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
), c AS (
  SELECT DISTINCT symbol, ex_date, ratio FROM splits WHERE ratio IS NOT NULL AND ratio > 0
), f AS (
  SELECT l.*, coalesce((SELECT product(c.ratio) FROM c WHERE c.symbol = l.symbol AND c.ex_date > l.d), 1.0)
         AS factor
  FROM l
)
SELECT symbol, seq, ts, price / factor AS price, size * factor AS size, factor FROM f
