-- Hourly bars over regular and extended hours, anchored at the open, unadjusted (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT t.*, e.exchange AS known, coalesce(e.open_min, 0) AS open_min, e.close_min, e.ext_open_min,
         e.ext_close_min, timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
), s AS (
  SELECT *, hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) AS sec,
         hour(local_ts) * 60 + minute(local_ts) AS mm FROM l
), k AS (
  SELECT * FROM s
  WHERE known IS NULL OR (sec >= open_min * 60 AND sec < close_min * 60)
     OR (ext_open_min IS NOT NULL AND ext_close_min IS NOT NULL
         AND sec >= ext_open_min * 60 AND sec < ext_close_min * 60)
)
SELECT symbol,
       CAST(CAST(local_ts AS DATE) AS TIMESTAMP)
         + to_minutes(CAST(mm - (((mm - open_min) % 60) + 60) % 60 AS BIGINT)) AS datetime,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(coalesce(size, 0.0)) AS volume
FROM k GROUP BY 1, 2
