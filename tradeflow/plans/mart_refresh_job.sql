-- Row counts of the three marts a refresh writes.
-- The mean price is exact: prices scaled to 10 decimals, summed as integers, rounded half away from zero.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
WITH c AS (
    SELECT symbol, price, quantity, price * quantity AS trade_value, trade_time
    FROM trade_archive
    WHERE price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity)
), candles AS (
    SELECT symbol,
           timezone('UTC', date_trunc('hour', epoch_ms(trade_time))) AS hour,
           count(*) AS trade_count,
           CASE WHEN isnan(sum(quantity)) OR isinf(sum(quantity)) OR abs(sum(quantity)) >= 1e8 THEN round(sum(quantity), 6) ELSE CAST(round(CAST(CAST(sum(quantity) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS volume,
           CASE WHEN isnan(sum(trade_value)) OR isinf(sum(trade_value)) OR abs(sum(trade_value)) >= 1e8 THEN round(sum(trade_value), 6) ELSE CAST(round(CAST(CAST(sum(trade_value) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS turnover,
           CASE WHEN isnan(min(price)) OR isinf(min(price)) OR abs(min(price)) >= 1e8 THEN round(min(price), 6) ELSE CAST(round(CAST(CAST(min(price) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS low,
           CASE WHEN isnan(max(price)) OR isinf(max(price)) OR abs(max(price)) >= 1e8 THEN round(max(price), 6) ELSE CAST(round(CAST(CAST(max(price) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS high,
           CASE WHEN isnan(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) OR isinf(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) OR abs(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END) >= 1e8 THEN round(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END, 6) ELSE CAST(round(CAST(CAST(CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS vwap
    FROM c
    GROUP BY ALL
), heat AS (
    SELECT symbol,
           CAST(hour(epoch_ms(trade_time)) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(epoch_ms(trade_time)) + 1 AS INTEGER) AS day_of_week,
           count(*) AS trade_count,
           CASE WHEN isnan(sum(quantity)) OR isinf(sum(quantity)) OR abs(sum(quantity)) >= 1e8 THEN round(sum(quantity), 4) ELSE CAST(round(CAST(CAST(sum(quantity) AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END AS volume,
           CASE WHEN isnan((CAST((2 * sum(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) * 10000000000 AS HUGEINT)) + count(price) * 10000) // (2 * count(price) * 10000) AS DOUBLE) / 1000000)) OR isinf((CAST((2 * sum(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) * 10000000000 AS HUGEINT)) + count(price) * 10000) // (2 * count(price) * 10000) AS DOUBLE) / 1000000)) OR abs((CAST((2 * sum(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) * 10000000000 AS HUGEINT)) + count(price) * 10000) // (2 * count(price) * 10000) AS DOUBLE) / 1000000)) >= 1e8 THEN round((CAST((2 * sum(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) * 10000000000 AS HUGEINT)) + count(price) * 10000) // (2 * count(price) * 10000) AS DOUBLE) / 1000000), 6) ELSE CAST(round(CAST(CAST((CAST((2 * sum(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) * 10000000000 AS HUGEINT)) + count(price) * 10000) // (2 * count(price) * 10000) AS DOUBLE) / 1000000) AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS avg_price
    FROM c
    GROUP BY ALL
), cm AS (
    SELECT symbol, CASE WHEN isnan(vwap) OR isinf(vwap) OR abs(vwap) >= 1e8 THEN round(vwap, 6) ELSE CAST(round(CAST(CAST(vwap AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS vwap, CASE WHEN isnan(volume) OR isinf(volume) OR abs(volume) >= 1e8 THEN round(volume, 6) ELSE CAST(round(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS volume, trade_count,
           CASE WHEN isnan(price_min) OR isinf(price_min) OR abs(price_min) >= 1e8 THEN round(price_min, 6) ELSE CAST(round(CAST(CAST(price_min AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_min, CASE WHEN isnan(price_max) OR isinf(price_max) OR abs(price_max) >= 1e8 THEN round(price_max, 6) ELSE CAST(round(CAST(CAST(price_max AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_max,
           CASE WHEN isnan(price_open) OR isinf(price_open) OR abs(price_open) >= 1e8 THEN round(price_open, 6) ELSE CAST(round(CAST(CAST(price_open AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_open, CASE WHEN isnan(price_close) OR isinf(price_close) OR abs(price_close) >= 1e8 THEN round(price_close, 6) ELSE CAST(round(CAST(CAST(price_close AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_close,
           CASE WHEN isnan(price_change_pct) OR isinf(price_change_pct) OR abs(price_change_pct) >= 1e8 THEN round(price_change_pct, 4) ELSE CAST(round(CAST(CAST(price_change_pct AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END AS price_change_pct,
           CASE WHEN isnan(price_max - price_min) OR isinf(price_max - price_min) OR abs(price_max - price_min) >= 1e8 THEN round(price_max - price_min, 6) ELSE CAST(round(CAST(CAST(price_max - price_min AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_range,
           window_start, window_end
    FROM window_archive
    WHERE vwap > 0 AND NOT isnan(vwap)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC) AS rn
    FROM cm WHERE symbol IS NOT NULL
), pair AS (
    SELECT cur.*, prev.price_open AS base
    FROM (SELECT * FROM ranked WHERE rn = 1) cur
    JOIN (SELECT symbol, price_open FROM ranked WHERE rn = 5) prev USING (symbol)
), movers AS (
    SELECT symbol, vwap, volume, trade_count, price_min, price_max, price_range, window_start, window_end,
           CASE WHEN isnan(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100) OR isinf(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100) OR abs(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100) >= 1e8 THEN round(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100, 4) ELSE CAST(round(CAST(CAST(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100 AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END AS price_change_pct,
           abs(CASE WHEN isnan(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100) OR isinf(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100) OR abs(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100) >= 1e8 THEN round(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100, 4) ELSE CAST(round(CAST(CAST(CASE WHEN base = 0 THEN NULL ELSE (price_close - base) / base END * 100 AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END) AS abs_change_pct,
           CASE WHEN price_close > base THEN 'UP' WHEN price_close < base THEN 'DOWN' ELSE 'FLAT' END
               AS direction
    FROM pair
)
SELECT 'hourly_candles' AS mart, count(*) AS rows FROM candles
UNION ALL SELECT 'volume_heatmap', count(*) FROM heat
UNION ALL SELECT 'top_movers', count(*) FROM movers
