SELECT base, quote, period, timestamp, ma_short, ma_med, ma_long, base_volume_med, volatility_med
FROM ${sliding_frames}
