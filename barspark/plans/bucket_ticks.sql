-- Every tick with a time, its local time and its hourly bar start anchored at the open (DuckDB dialect).
WITH l AS (
  SELECT t.symbol, t.seq, t.ts, coalesce(e.open_min, 0) AS open_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM ticks t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
  WHERE t.ts IS NOT NULL
), m AS (SELECT *, hour(local_ts) * 60 + minute(local_ts) AS mm FROM l)
SELECT symbol, seq, ts, local_ts,
       CAST(CAST(local_ts AS DATE) AS TIMESTAMP)
         + to_minutes(CAST(mm - (((mm - open_min) % 60) + 60) % 60 AS BIGINT)) AS bar_start
FROM m
