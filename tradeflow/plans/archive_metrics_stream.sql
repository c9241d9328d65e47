-- Raw metrics table after the archive stream consumed the topic: the finalized windows.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
WITH r AS (
    SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS v FROM trade_records
), o AS (
    SELECT CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM r
), f AS (
    SELECT
        CASE json_type(j, '$.symbol') WHEN 'VARCHAR' THEN json_extract_string(j, '$.symbol')
             WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.symbol') AS VARCHAR) END AS symbol,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.price') AS DOUBLE)
             WHEN json_extract_string(j, '$.price') IN ('NaN', 'Infinity', '-Infinity')
             THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.quantity') AS DOUBLE)
             WHEN json_extract_string(j, '$.quantity') IN ('NaN', 'Infinity', '-Infinity')
             THEN CAST(json_extract_string(j, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.is_buyer_market_maker') = 'BOOLEAN'
             THEN CAST(json_extract(j, '$.is_buyer_market_maker') AS BOOLEAN) END AS is_buyer_market_maker,
        CASE json_type(j, '$.ingested_at') WHEN 'VARCHAR' THEN json_extract_string(j, '$.ingested_at')
             WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.ingested_at') AS VARCHAR) END AS ingested_at
    FROM o
), trades AS (
SELECT symbol, price, quantity, trade_time, event_time, is_buyer_market_maker, ingested_at,
       CASE WHEN event_time IS NOT NULL THEN timezone('UTC', make_timestamp(event_time * 1000)) END AS event_ts
FROM f
), t AS (
    SELECT symbol, price, quantity, trade_time, epoch_us(event_ts) AS eu,
           epoch_us(event_ts) - (((epoch_us(event_ts) % 30000000) + 30000000) % 30000000) AS s1
    FROM trades
    WHERE event_ts IS NOT NULL
), w AS (
    SELECT symbol, price, quantity, trade_time, eu, unnest([s1 - 30000000, s1]) AS ws FROM t
), a AS (
    SELECT symbol, ws,
           sum(price * quantity) AS turnover,
           sum(quantity) AS volume,
           count(*) AS trade_count,
           min(price) AS price_min,
           max(price) AS price_max,
           first(price ORDER BY eu ASC, trade_time ASC NULLS FIRST, price ASC NULLS FIRST) AS price_open,
           first(price ORDER BY eu DESC, trade_time DESC NULLS LAST, price DESC NULLS LAST) AS price_close
    FROM w
    GROUP BY symbol, ws
), m AS (
    SELECT symbol,
           CASE WHEN volume = 0 THEN NULL ELSE turnover / volume END AS vwap,
           volume, trade_count, price_min, price_max, price_open, price_close,
           CASE WHEN isnan(CASE WHEN price_open = 0 THEN NULL ELSE (price_close - price_open) / price_open END * 100) OR isinf(CASE WHEN price_open = 0 THEN NULL ELSE (price_close - price_open) / price_open END * 100) OR abs(CASE WHEN price_open = 0 THEN NULL ELSE (price_close - price_open) / price_open END * 100) >= 1e8 THEN round(CASE WHEN price_open = 0 THEN NULL ELSE (price_close - price_open) / price_open END * 100, 4) ELSE CAST(round(CAST(CAST(CASE WHEN price_open = 0 THEN NULL ELSE (price_close - price_open) / price_open END * 100 AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END
               AS price_change_pct,
           timezone('UTC', make_timestamp(ws)) AS window_start,
           timezone('UTC', make_timestamp(ws + 60000000)) AS window_end
    FROM a
)
SELECT * FROM m WHERE window_end <= (SELECT max(event_ts) FROM trades) - INTERVAL 30 SECOND
