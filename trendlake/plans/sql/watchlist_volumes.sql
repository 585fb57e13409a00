SELECT quote, timestamp, volume
FROM candles SEMI JOIN watchlist USING (quote)
WHERE base = 'USDT' AND period = 900
  AND timestamp > TIMESTAMPTZ '2024-03-05 10:00:00+00' AND timestamp <= TIMESTAMPTZ '2024-03-05 12:00:00+00'
