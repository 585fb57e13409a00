-- The stored candles, with a null run_at, and the first version of every other.
SELECT * EXCLUDE (fetch_id, element_idx)
FROM (FROM candles UNION ALL BY NAME FROM ${chart_versions})
QUALIFY 1 = row_number() OVER (
    PARTITION BY base, quote, period, timestamp ORDER BY run_at NULLS FIRST, fetch_id, element_idx
)
