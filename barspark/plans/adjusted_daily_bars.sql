-- Daily bars of split-adjusted ticks, all sessions (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT t.*, timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
), c AS (
  SELECT DISTINCT symbol, ex_date, ratio FROM splits WHERE ratio IS NOT NULL AND ratio > 0
), a AS (
  SELECT l.*, coalesce((SELECT product(c.ratio) FROM c WHERE c.symbol = l.symbol
                        AND c.ex_date > CAST(l.local_ts AS DATE)), 1.0) AS factor
  FROM l
)
SELECT symbol, CAST(CAST(local_ts AS DATE) AS TIMESTAMP) AS datetime,
       first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high, min(price / factor) AS low,
       last(price / factor ORDER BY ts, seq) AS close, sum(coalesce(size * factor, 0.0)) AS volume
FROM a GROUP BY 1, 2
