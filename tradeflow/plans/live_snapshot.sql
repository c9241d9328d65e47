-- Live push record: all movers and the alerts above 0.5 percent, as two ordered lists.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
WITH cm AS (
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
SELECT
    coalesce((SELECT list({'symbol': symbol, 'vwap': CASE WHEN isnan(vwap) OR isinf(vwap) OR abs(vwap) >= 1e8 THEN round(vwap, 4) ELSE CAST(round(CAST(CAST(vwap AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END, 'price_change_pct': CASE WHEN isnan(price_change_pct) OR isinf(price_change_pct) OR abs(price_change_pct) >= 1e8 THEN round(price_change_pct, 4) ELSE CAST(round(CAST(CAST(price_change_pct AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END,
                           'direction': direction, 'trade_count': trade_count,
                           'abs_change_pct': CASE WHEN isnan(abs_change_pct) OR isinf(abs_change_pct) OR abs(abs_change_pct) >= 1e8 THEN round(abs_change_pct, 4) ELSE CAST(round(CAST(CAST(abs_change_pct AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END,
                           'window_end': strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') || '+00'}
                          ORDER BY abs_change_pct DESC NULLS LAST, symbol) FROM movers), []) AS top_movers,
    coalesce((SELECT list({'symbol': symbol, 'price_change_pct': CASE WHEN isnan(price_change_pct) OR isinf(price_change_pct) OR abs(price_change_pct) >= 1e8 THEN round(price_change_pct, 4) ELSE CAST(round(CAST(CAST(price_change_pct AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END, 'vwap': CASE WHEN isnan(vwap) OR isinf(vwap) OR abs(vwap) >= 1e8 THEN round(vwap, 4) ELSE CAST(round(CAST(CAST(vwap AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END,
                           'direction': direction,
                           'window_end': strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') || '+00'}
                          ORDER BY abs(price_change_pct) DESC, symbol)
              FROM movers WHERE abs(price_change_pct) > 0.5), []) AS alerts
