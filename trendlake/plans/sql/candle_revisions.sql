WITH fetched AS (
    SELECT base, quote, period, timestamp,
           list(average ORDER BY run_at, fetch_id, element_idx) AS averages,
           list(volume ORDER BY run_at, fetch_id, element_idx) AS volumes
    FROM ${chart_versions}
    GROUP BY base, quote, period, timestamp
)
SELECT base, quote, period, timestamp, len(averages) AS fetched, average AS kept_average,
       averages[-1] AS latest_average, volume AS kept_volume, volumes[-1] AS latest_volume
FROM fetched JOIN ${kept_candles} USING (base, quote, period, timestamp)
WHERE average IS NULL OR abs(average - latest_average) > 1e-6 * greatest(abs(average), abs(latest_average))
   OR volume IS NULL OR abs(volume - latest_volume) > 1e-6 * greatest(abs(volume), abs(latest_volume))
