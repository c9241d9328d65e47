-- Raw trades the staging filter drops.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
SELECT symbol, price, quantity, trade_time, event_time, is_buyer_market_maker, ingested_at, event_ts
FROM trade_archive
WHERE NOT coalesce(price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity), false)
