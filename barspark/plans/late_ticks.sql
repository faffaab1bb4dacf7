-- Ticks that arrived more than ten minutes after their trade time, once per seq (DuckDB dialect).
SELECT DISTINCT symbol, seq, ts, received_at,
       epoch_us(received_at - ts) / 1000000.0 AS delay_seconds
FROM ticks WHERE ts IS NOT NULL AND epoch_us(received_at - ts) > 600 * 1000000
