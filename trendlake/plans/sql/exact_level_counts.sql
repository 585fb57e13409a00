-- The numbers that distinct_levels estimates.
SELECT market, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(DISTINCT (market, price)) AS n_levels
FROM book_events
WHERE kind IN ('i', 'o') AND price IS NOT NULL AND size >= 1e-10
GROUP BY GROUPING SETS (market, hour_start, ())
