-- Past price spikes: runs of successive windows whose change over five windows is beyond 0.5%.
WITH cm AS (
    SELECT symbol, CASE WHEN isnan(vwap) OR isinf(vwap) OR abs(vwap) >= 1e8 THEN round(vwap, 6) ELSE CAST(round(CAST(CAST(vwap AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS vwap, CASE WHEN isnan(volume) OR isinf(volume) OR abs(volume) >= 1e8 THEN round(volume, 6) ELSE CAST(round(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS volume, trade_count,
           CASE WHEN isnan(price_min) OR isinf(price_min) OR abs(price_min) >= 1e8 THEN round(price_min, 6) ELSE CAST(round(CAST(CAST(price_min AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_min, CASE WHEN isnan(price_max) OR isinf(price_max) OR abs(price_max) >= 1e8 THEN round(price_max, 6) ELSE CAST(round(CAST(CAST(price_max AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_max,
           CASE WHEN isnan(price_open) OR isinf(price_open) OR abs(price_open) >= 1e8 THEN round(price_open, 6) ELSE CAST(round(CAST(CAST(price_open AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_open, CASE WHEN isnan(price_close) OR isinf(price_close) OR abs(price_close) >= 1e8 THEN round(price_close, 6) ELSE CAST(round(CAST(CAST(price_close AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_close,
           CASE WHEN isnan(price_change_pct) OR isinf(price_change_pct) OR abs(price_change_pct) >= 1e8 THEN round(price_change_pct, 4) ELSE CAST(round(CAST(CAST(price_change_pct AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END AS price_change_pct,
           CASE WHEN isnan(price_max - price_min) OR isinf(price_max - price_min) OR abs(price_max - price_min) >= 1e8 THEN round(price_max - price_min, 6) ELSE CAST(round(CAST(CAST(price_max - price_min AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_range,
           window_start, window_end
    FROM window_archive
    WHERE vwap > 0 AND NOT isnan(vwap)
), one AS (
    SELECT symbol, window_end, price_open, price_close FROM cm
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, window_end
        ORDER BY trade_count DESC NULLS LAST, price_open DESC NULLS LAST, price_close DESC NULLS LAST) = 1
), p AS (
    SELECT *, nullif(lag(price_open, 4) OVER (PARTITION BY symbol ORDER BY window_end), 0) AS base FROM one
), c AS (
    SELECT symbol, window_end, (price_close - base) / base * 100 AS raw FROM p
), r AS (
    SELECT symbol, window_end, CASE WHEN isnan(raw) OR isinf(raw) OR abs(raw) >= 1e8 THEN round(raw, 4)
           ELSE CAST(round(CAST(CAST(raw AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END AS change
    FROM c
), d AS (
    SELECT *, CASE WHEN isnan(change) THEN NULL WHEN change > 0.5 THEN 'UP' WHEN change < -0.5 THEN 'DOWN' END AS direction,
           row_number() OVER (PARTITION BY symbol ORDER BY window_end) AS place
    FROM r
), g AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, direction ORDER BY window_end) AS run FROM d
)
SELECT symbol, direction, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS alert_count, arg_max(change, abs(change)) AS peak_change_pct
FROM g
WHERE direction IS NOT NULL
GROUP BY symbol, direction, run
