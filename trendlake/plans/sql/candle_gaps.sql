SELECT base, quote, period, to_timestamp((before + 1) * period) AS first_missing,
       to_timestamp((step - 1) * period) AS last_missing, step - before - 1 AS n_missing
FROM (
    SELECT *, epoch_us(timestamp) // 1000000 // period AS step,
           lag(step) OVER (PARTITION BY base, quote, period ORDER BY timestamp) AS before
    FROM candles
    WHERE CASE WHEN period > 0 THEN epoch_us(timestamp) % (CAST(period AS BIGINT) * 1000000) = 0 END
)
WHERE n_missing > 0
