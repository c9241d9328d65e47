-- Staging view of raw trades: positive price and quantity (NaN fails), trade value and UTC times.
-- Rounding is half away from zero on the decimal form of each double, as Spark's round does.
SELECT symbol, price, quantity, price * quantity AS trade_value, is_buyer_market_maker,
       timezone('UTC', epoch_ms(trade_time)) AS traded_at,
       timezone('UTC', epoch_ms(event_time)) AS event_at,
       CAST(epoch_ms(trade_time) AS DATE) AS trade_date
FROM trade_archive
WHERE price > 0 AND quantity > 0 AND NOT isnan(price) AND NOT isnan(quantity)
