SELECT quote, TIMESTAMPTZ '2024-03-05 12:00:00+00' AS timestamp, average, average AS target, 1::DOUBLE AS confidence
FROM candles c SEMI JOIN watchlist USING (quote)
WHERE base = 'USDT' AND period = 900 AND average > 0 AND c.timestamp <= TIMESTAMPTZ '2024-03-05 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY quote ORDER BY c.timestamp DESC) = 1
