-- Chart candles per minute, hour and day of trade time, from the decoded and cleaned trade topic.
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
    SELECT symbol, price, quantity, trade_time, event_time
    FROM trades
    WHERE price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity)
), s AS (
    SELECT *, unnest(['minute', 'hour', 'day']) AS step FROM c
), t AS (
    SELECT *, timezone('UTC', date_trunc(step, epoch_ms(trade_time))) AS start FROM s
)
SELECT step, symbol, start,
       first(price ORDER BY trade_time ASC NULLS FIRST, event_time ASC NULLS FIRST, price ASC) AS open,
       max(price) AS high,
       min(price) AS low,
       first(price ORDER BY trade_time DESC NULLS LAST, event_time DESC NULLS LAST, price DESC) AS close,
       count(*) AS trade_count,
       sum(quantity) AS volume,
       sum(price * quantity) / sum(quantity) AS vwap
FROM t
GROUP BY step, symbol, start
