-- Each quote's newest candle, indicators and first failed gate, over the candles `seen` at each as_of.
SELECT *, 0.995::DOUBLE * average AS target, average / nullif(ma_med, 0) AS confidence,
       CASE
           WHEN NOT ${screenable_quotes} THEN 'instrument'
           WHEN NOT fresh THEN 'freshness'
           WHEN (min_average > 1e-6) IS NOT TRUE THEN 'price'
           WHEN n_candles <= 195 THEN 'completeness'
           WHEN (base_volume_med > 6000) IS NOT TRUE THEN 'turnover'
           WHEN (average > greatest(ma_short, least_of_six) AND ma_short > ma_med AND ma_med > ma_long) IS NOT TRUE
               THEN 'trend'
           WHEN (volatility_med < 0.02) IS NOT TRUE THEN 'volatility'
           ELSE 'passed'
       END AS outcome
FROM (
    SELECT as_of, quote, max(timestamp) AS timestamp, min(seconds_old) < 1800 AS fresh,
           first(average ORDER BY age) AS average, first(volume ORDER BY age) AS volume,
           avg(average) FILTER (age <= 6) AS ma_short, min(average) FILTER (age <= 6) AS least_of_six,
           avg(average) FILTER (age <= 11) AS ma10,
           avg(average) FILTER (age <= 31) AS ma_med, avg(average) FILTER (age <= 201) AS ma_long,
           sum(volume * average) FILTER (age <= 31) AS base_volume_med,
           max((high - low) / nullif(low, 0)) FILTER (age <= 31) AS volatility_med,
           count(*) FILTER (seconds_old < 180000) AS n_candles,
           min(average) FILTER (seconds_old < 180000) AS min_average,
           sum(volume) FILTER (seconds_old < 86400) AS day_volume,
           sum(volume * average) FILTER (seconds_old < 86400) AS day_turnover
    FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, quote ORDER BY timestamp DESC) AS age,
               (epoch_us(as_of) - epoch_us(timestamp)) / 1e6 AS seconds_old
        FROM seen
        WHERE base = 'USDT' AND period = 900 AND timestamp <= as_of
    )
    GROUP BY as_of, quote
)
