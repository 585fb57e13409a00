SELECT base, period, CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS day, count(*) AS n_candles,
       count(DISTINCT quote) AS n_quotes, min(timestamp) AS first_at, max(timestamp) AS last_at,
       sum(volume) AS total_volume
FROM candles
GROUP BY ALL
