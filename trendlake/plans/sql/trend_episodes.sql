SELECT base, quote, period, min(timestamp) AS start_at, max(timestamp) AS end_at, count(*) AS n_candles,
       first(average ORDER BY place) AS start_average, last(average ORDER BY place) AS end_average,
       max(average) AS peak_average, bool_or(place = length) AS ongoing
FROM (
    SELECT *, count(*) OVER (PARTITION BY base, quote, period) AS length,
           place - row_number() OVER (PARTITION BY base, quote, period, trending ORDER BY place) AS run
    FROM ${sliding_frames}
)
WHERE trending
GROUP BY base, quote, period, run
