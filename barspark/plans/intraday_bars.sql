-- 15-minute bars anchored at each exchange's regular open (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT t.*, coalesce(e.open_min, 0) AS open_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
), b AS (
  SELECT *, hour(local_ts) * 60 + minute(local_ts) AS m FROM l
)
SELECT symbol,
       CAST(CAST(local_ts AS DATE) AS TIMESTAMP)
         + to_minutes(CAST(m - (((m - open_min) % 15) + 15) % 15 AS BIGINT)) AS datetime,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(coalesce(size, 0.0)) AS volume
FROM b GROUP BY 1, 2
