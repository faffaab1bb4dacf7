-- The newest 1,460 regular-session split-adjusted daily bars per symbol (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT t.*, e.exchange AS known, e.open_min, e.close_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
), r AS (
  SELECT * FROM l
  WHERE known IS NULL OR (hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) >= open_min * 60
                          AND hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) < close_min * 60)
), c AS (
  SELECT DISTINCT symbol, ex_date, ratio FROM splits WHERE ratio IS NOT NULL AND ratio > 0
), a AS (
  SELECT r.*, coalesce((SELECT product(c.ratio) FROM c WHERE c.symbol = r.symbol
                        AND c.ex_date > CAST(r.local_ts AS DATE)), 1.0) AS factor
  FROM r
), b AS (
  SELECT symbol, CAST(CAST(local_ts AS DATE) AS TIMESTAMP) AS datetime,
         first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high,
         min(price / factor) AS low, last(price / factor ORDER BY ts, seq) AS close,
         sum(coalesce(size * factor, 0.0)) AS volume
  FROM a GROUP BY 1, 2
)
SELECT symbol, datetime, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) AS rn FROM b)
WHERE rn <= 1460
