-- Raw trades of the tracked pairs (trimmed, upper-cased, each once).
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
SELECT symbol, price, quantity, trade_time, event_time, is_buyer_market_maker, ingested_at, event_ts
FROM trade_archive
WHERE symbol IN (SELECT DISTINCT upper(trim(pair)) FROM tracked_pairs WHERE pair IS NOT NULL)
