-- Exchange frames normalization drops: not a JSON object, no data object, one of s, p, q, T, E, m
-- missing, or p or q not readable as a number.
WITH o AS (
    SELECT received_at, frame,
           CASE WHEN json_valid(frame) THEN CASE WHEN json_type(frame) = 'OBJECT' THEN frame END END AS j
    FROM exchange_frames
), d AS (
    SELECT received_at, frame,
           CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS data
    FROM o
), f AS (
    SELECT received_at, frame, data,
           CASE json_type(data, '$.p') WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(data, '$.p') AS DOUBLE)
                WHEN 'DOUBLE' THEN CAST(json_extract(data, '$.p') AS DOUBLE)
                WHEN 'BIGINT' THEN CAST(json_extract(data, '$.p') AS DOUBLE)
                WHEN 'UBIGINT' THEN CAST(json_extract(data, '$.p') AS DOUBLE) END AS price,
           CASE json_type(data, '$.q') WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(data, '$.q') AS DOUBLE)
                WHEN 'DOUBLE' THEN CAST(json_extract(data, '$.q') AS DOUBLE)
                WHEN 'BIGINT' THEN CAST(json_extract(data, '$.q') AS DOUBLE)
                WHEN 'UBIGINT' THEN CAST(json_extract(data, '$.q') AS DOUBLE) END AS quantity,
           CASE json_type(data, '$.s') WHEN 'VARCHAR' THEN json_extract_string(data, '$.s')
                WHEN 'NULL' THEN NULL ELSE CAST(json_extract(data, '$.s') AS VARCHAR) END AS symbol,
           CASE WHEN json_type(data, '$.T') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.T') AS BIGINT) END AS trade_time,
           CASE WHEN json_type(data, '$.E') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.E') AS BIGINT) END AS event_time,
           CASE WHEN json_type(data, '$.m') = 'BOOLEAN' THEN CAST(json_extract(data, '$.m') AS BOOLEAN) END AS is_buyer_market_maker
    FROM d
)
SELECT received_at, frame
FROM f
WHERE NOT coalesce(data IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND symbol IS NOT NULL
                   AND trade_time IS NOT NULL AND event_time IS NOT NULL AND is_buyer_market_maker IS NOT NULL, false)
