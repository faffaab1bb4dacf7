-- Distinct symbols with a valid tick per UTC date, counted exactly (DuckDB dialect).
SELECT CAST(ts AS DATE) AS trade_date, count(DISTINCT symbol) AS est_symbols
FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY 1
