-- Trades, volume and NULL sizes per symbol, local day and session (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT t.*, e.exchange AS known, e.open_min, e.close_min, e.ext_open_min, e.ext_close_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
), s AS (SELECT *, hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) AS sec FROM l)
SELECT symbol, CAST(local_ts AS DATE) AS trade_date,
       CASE WHEN known IS NULL THEN 'regular'
            WHEN sec >= open_min * 60 AND sec < close_min * 60 THEN 'regular'
            WHEN ext_open_min IS NOT NULL AND ext_close_min IS NOT NULL
                 AND sec >= ext_open_min * 60 AND sec < ext_close_min * 60 THEN 'extended'
            ELSE 'closed' END AS session,
       count(*) AS trades, sum(coalesce(size, 0.0)) AS volume, count(*) FILTER (WHERE size IS NULL) AS null_size
FROM s GROUP BY 1, 2, 3
