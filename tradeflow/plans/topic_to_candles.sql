-- Hourly candles straight from the trade topic: decode, clean, aggregate.
-- Rounding is half away from zero on the decimal form of each double; sums are taken at 15 significant digits first.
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
), c AS (
    SELECT symbol, price, quantity, price * quantity AS trade_value, trade_time
    FROM trades
    WHERE price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity)
), candles AS (
    SELECT symbol,
           timezone('UTC', date_trunc('hour', epoch_ms(trade_time))) AS hour,
           count(*) AS trade_count,
           CASE WHEN isnan(sum(quantity)) OR isinf(sum(quantity)) OR abs(sum(quantity)) >= 1e8 THEN round(sum(quantity), 6) ELSE CAST(round(CAST(CAST(CAST(printf('%.14e', sum(quantity)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS volume,
           CASE WHEN isnan(sum(trade_value)) OR isinf(sum(trade_value)) OR abs(sum(trade_value)) >= 1e8 THEN round(sum(trade_value), 6) ELSE CAST(round(CAST(CAST(CAST(printf('%.14e', sum(trade_value)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS turnover,
           CASE WHEN isnan(min(price)) OR isinf(min(price)) OR abs(min(price)) >= 1e8 THEN round(min(price), 6) ELSE CAST(round(CAST(CAST(min(price) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS low,
           CASE WHEN isnan(max(price)) OR isinf(max(price)) OR abs(max(price)) >= 1e8 THEN round(max(price), 6) ELSE CAST(round(CAST(CAST(max(price) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS high,
           CASE WHEN isnan(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) OR isinf(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) OR abs(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) >= 1e8 THEN round(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END, 6) ELSE CAST(round(CAST(CAST(CAST(printf('%.14e', CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS vwap
    FROM c
    GROUP BY ALL
)
SELECT * FROM candles ORDER BY symbol, hour DESC
