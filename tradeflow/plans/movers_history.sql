-- Versions of the movers mart under a refresh every 5 minutes: the newest window of each symbol at each refresh.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
WITH cm AS (
    SELECT symbol, window_end, trade_count,
           CASE WHEN isnan(price_open) OR isinf(price_open) OR abs(price_open) >= 1e8 THEN round(price_open, 6) ELSE CAST(round(CAST(CAST(price_open AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_open,
           CASE WHEN isnan(price_close) OR isinf(price_close) OR abs(price_close) >= 1e8 THEN round(price_close, 6) ELSE CAST(round(CAST(CAST(price_close AS VARCHAR) AS DECIMAL(38,30)), 6) AS DOUBLE) END AS price_close
    FROM window_archive
    WHERE vwap > 0 AND NOT isnan(vwap) AND symbol IS NOT NULL
), one AS (
    SELECT * FROM cm
    QUALIFY row_number() OVER (PARTITION BY symbol, window_end
        ORDER BY trade_count DESC NULLS LAST, price_open DESC NULLS LAST, price_close DESC NULLS LAST) = 1
), seen AS (
    SELECT symbol, window_end, price_close, lag(price_open, 4) OVER w AS base, row_number() OVER w AS place,
           time_bucket(INTERVAL 5 MINUTE, window_end + INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND) AS refresh
    FROM one
    WINDOW w AS (PARTITION BY symbol ORDER BY window_end)
), v AS (
    SELECT *, (price_close - base) / nullif(base, 0) * 100 AS change FROM seen
    WHERE place >= 5
    QUALIFY row_number() OVER (PARTITION BY symbol, refresh ORDER BY window_end DESC) = 1
)
SELECT symbol, refresh AS valid_from, lead(refresh) OVER (PARTITION BY symbol ORDER BY refresh) AS valid_to, window_end,
       CASE WHEN isnan(change) OR isinf(change) OR abs(change) >= 1e8 THEN round(change, 4) ELSE CAST(round(CAST(CAST(change AS VARCHAR) AS DECIMAL(38,30)), 4) AS DOUBLE) END AS price_change_pct,
       CASE WHEN price_close > base THEN 'UP' WHEN price_close < base THEN 'DOWN' ELSE 'FLAT' END AS direction
FROM v
