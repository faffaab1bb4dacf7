-- The newest value of each quote field per symbol in recorded quote updates (DuckDB dialect).
WITH chunks AS (SELECT DISTINCT capture_id, seq, received_at, chunk FROM captures),
split AS (SELECT * EXCLUDE chunk, string_split_regex(chunk, '~m~\d+~m~') AS parts FROM chunks),
frames AS (SELECT * EXCLUDE parts, unnest(range(1, len(parts))) AS pos, unnest(parts[2:]) AS payload FROM split),
updates AS (
  SELECT * EXCLUDE payload, json_extract(payload, '$.p[1]') AS u FROM frames
  WHERE CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.m') = 'qsd' END
), fields AS (
  SELECT u ->> '$.n' AS symbol, unnest(json_keys(u, '$.v')) AS field, u, received_at, capture_id, seq, pos
  FROM updates WHERE json_type(u, '$.n') = 'VARCHAR' AND json_type(u, '$.v') = 'OBJECT'
)
SELECT symbol, field,
       first(json_extract_string(u, '$.v."' || field || '"') ORDER BY received_at DESC, capture_id DESC, seq DESC, pos DESC) AS value,
       max(received_at) AS updated_at, count(*) AS updates
FROM fields GROUP BY symbol, field
