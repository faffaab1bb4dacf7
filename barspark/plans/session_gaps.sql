-- Regular-session minutes without a trade, as longest runs per symbol and local day (DuckDB dialect).
WITH l AS (
  SELECT symbol, coalesce(e.open_min, 0) AS open_min, coalesce(e.close_min, 1440) AS close_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM ticks t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
  WHERE ts IS NOT NULL AND price IS NOT NULL
), traded AS (
  SELECT DISTINCT symbol, CAST(local_ts AS DATE) AS trade_date, open_min, close_min,
         hour(local_ts) * 60 + minute(local_ts) AS m
  FROM l WHERE hour(local_ts) * 60 + minute(local_ts) BETWEEN open_min AND close_min - 1
), every_minute AS (
  SELECT symbol, trade_date, unnest(range(open_min, close_min)) AS m
  FROM (SELECT DISTINCT symbol, trade_date, open_min, close_min FROM traded)
), empty AS (
  SELECT *, m - row_number() OVER (PARTITION BY symbol, trade_date ORDER BY m) AS run
  FROM every_minute ANTI JOIN traded USING (symbol, trade_date, m)
)
SELECT symbol, trade_date, CAST(trade_date AS TIMESTAMP) + to_minutes(CAST(min(m) AS INT)) AS gap_start,
       CAST(count(*) AS INT) AS minutes
FROM empty GROUP BY symbol, trade_date, run
