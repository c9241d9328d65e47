-- Every cleaned trade against the VWAP of its symbol's latest window that had ended by then.
WITH t AS (
    SELECT symbol, price, quantity, trade_time, epoch_us(event_ts) AS eu,
           epoch_us(event_ts) - (((epoch_us(event_ts) % 30000000) + 30000000) % 30000000) AS s1
    FROM trade_archive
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
), b AS (
    SELECT symbol, window_end, vwap FROM m WHERE vwap > 0 AND NOT isnan(vwap)
), trades AS (
    SELECT symbol, price, quantity, timezone('UTC', epoch_ms(event_time)) AS event_at
    FROM trade_archive
    WHERE price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity)
)
SELECT trades.symbol, price, quantity, event_at, b.window_end AS benchmark_end, b.vwap AS benchmark_vwap,
       CASE WHEN abs(price - b.vwap) < b.vwap * 1e-9 THEN 'NEUTRAL'
            WHEN price > b.vwap THEN 'BULLISH'
            WHEN price < b.vwap THEN 'BEARISH' END AS signal
FROM trades ASOF LEFT JOIN b ON trades.symbol = b.symbol AND trades.event_at >= b.window_end
