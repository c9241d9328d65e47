-- Distinct raw trades.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
SELECT DISTINCT symbol, price, quantity, trade_time, event_time, is_buyer_market_maker, ingested_at, event_ts
FROM trade_archive
