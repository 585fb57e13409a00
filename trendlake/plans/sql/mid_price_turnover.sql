SELECT *, volume * (high + low) / 2 AS usdt_volume
FROM candles SEMI JOIN watchlist USING (quote)
WHERE timestamp > TIMESTAMPTZ '2024-03-05 09:30:00+00' AND timestamp <= TIMESTAMPTZ '2024-03-05 12:00:00+00'
