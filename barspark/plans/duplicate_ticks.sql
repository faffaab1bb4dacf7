-- Feed sequence numbers delivered more than once (DuckDB dialect).
SELECT seq, any_value(symbol) AS symbol, any_value(ts) AS ts, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ticks GROUP BY seq HAVING count(*) > 1
