-- The log return of each priced candle over the one exactly a period before it.
WITH priced AS (FROM candles WHERE base = 'USDT' AND period = 900 AND average > 0)
SELECT c.quote, c.timestamp, ln(c.average / p.average) AS own
FROM priced c JOIN priced p ON p.quote = c.quote AND epoch_us(p.timestamp) = epoch_us(c.timestamp) - 900000000
