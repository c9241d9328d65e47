-- Candles that close after a traded value of 100000: a trade belongs to the bar in which the value before it lies.
WITH t AS (
    SELECT symbol, price, quantity, price * quantity AS trade_value,
           timezone('UTC', epoch_ms(trade_time)) AS traded_at, timezone('UTC', epoch_ms(event_time)) AS event_at
    FROM trade_archive
    WHERE price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity)
      AND trade_time IS NOT NULL AND isfinite(price * quantity)
), b AS (
    SELECT *, row_number() OVER w AS place,
           coalesce(sum(CAST(trade_value AS DECIMAL(38,15))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM t
    WINDOW w AS (PARTITION BY symbol ORDER BY traded_at, event_at NULLS FIRST, price, quantity)
)
SELECT symbol, CAST(floor(before / 100000) AS BIGINT) AS bar, min(traded_at) AS started_at, max(traded_at) AS ended_at,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       count(*) AS trade_count, sum(quantity) AS volume, sum(trade_value) AS turnover, sum(trade_value) / sum(quantity) AS vwap
FROM b
GROUP BY ALL
