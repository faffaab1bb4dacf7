-- The ten symbols with the most distinct valid trades, counted exactly (DuckDB dialect).
SELECT symbol, count(DISTINCT seq) AS est_ticks
FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL
GROUP BY symbol ORDER BY est_ticks DESC, symbol LIMIT 10
