-- First and last trade, trades and local trading days per symbol (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
)
SELECT t.symbol, min(t.ts) AS first_ts, max(t.ts) AS last_ts, count(*) AS trades,
       count(DISTINCT CAST(timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS DATE)) AS trading_days
FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
GROUP BY t.symbol
