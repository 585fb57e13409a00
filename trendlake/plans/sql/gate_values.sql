-- The values whose quantiles gate_quantiles estimates.
FROM (
    SELECT CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS day, unnest(['turnover', 'volatility']) AS measure,
           unnest([base_volume_med, volatility_med]) AS value
    FROM ${sliding_frames}
    WHERE base = 'USDT' AND period = 900
)
WHERE value IS NOT NULL
