SELECT quote, timestamp, average, volume, ma_short, ma_med, ma_long, base_volume_med, volatility_med
FROM ${sliding_frames}
WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2024-03-05 12:00:00+00'
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY quote)
