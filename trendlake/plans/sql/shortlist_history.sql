SELECT quote, timestamp, average, 0.995::DOUBLE * average AS target, average / nullif(ma_med, 0) AS confidence
FROM ${sliding_frames}
WHERE base = 'USDT' AND period = 900 AND ${screenable_quotes}
WINDOW lookback AS (PARTITION BY quote ORDER BY epoch_us(timestamp) RANGE 179999999999 PRECEDING)
QUALIFY count(*) OVER lookback > 195 AND min(average) OVER lookback > 1e-6
    AND trending AND base_volume_med > 6000 AND volatility_med < 0.02
