-- Every tick with a time labelled regular, extended or closed (DuckDB dialect).
WITH l AS (
  SELECT t.symbol, t.seq, t.ts, e.exchange AS known, e.open_min, e.close_min, e.ext_open_min, e.ext_close_min,
         timezone(coalesce(e.tz, 'UTC'), t.ts AT TIME ZONE 'UTC') AS local_ts
  FROM ticks t LEFT JOIN exchanges e ON split_part(t.symbol, ':', 1) = e.exchange
  WHERE t.ts IS NOT NULL
), s AS (SELECT *, hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) AS sec FROM l)
SELECT symbol, seq, ts,
       CASE WHEN known IS NULL THEN 'regular'
            WHEN sec >= open_min * 60 AND sec < close_min * 60 THEN 'regular'
            WHEN ext_open_min IS NOT NULL AND ext_close_min IS NOT NULL
                 AND sec >= ext_open_min * 60 AND sec < ext_close_min * 60 THEN 'extended'
            ELSE 'closed' END AS session
FROM s
