-- Distinct raw window metrics.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
SELECT DISTINCT symbol, vwap, volume, trade_count, price_min, price_max, price_open, price_close,
       price_change_pct, window_start, window_end
FROM window_archive
