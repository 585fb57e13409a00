SELECT base, quote, period, timestamp, average, ma_short, ma_med, ma_long, base_volume_med, volatility_med, trending
FROM ${sliding_frames}
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY base, quote, period)
