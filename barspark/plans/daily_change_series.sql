-- Regular-session split-adjusted daily closes and their change from the previous bar (DuckDB dialect).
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
  SELECT r.*, price / coalesce((SELECT product(c.ratio) FROM c WHERE c.symbol = r.symbol
                                AND c.ex_date > CAST(r.local_ts AS DATE)), 1.0) AS adj
  FROM r
), b AS (
  SELECT symbol, CAST(CAST(local_ts AS DATE) AS TIMESTAMP) AS datetime, last(adj ORDER BY ts, seq) AS close
  FROM a GROUP BY 1, 2
)
SELECT symbol, datetime, close, lag(close) OVER w AS prev_close, close - lag(close) OVER w AS ch,
       CASE WHEN lag(close) OVER w <> 0 THEN 100 * (close - lag(close) OVER w) / lag(close) OVER w END AS chp
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
