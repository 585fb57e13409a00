WITH RECURSIVE prices AS MATERIALIZED (
    SELECT quote, timestamp, average, place, 0.995::DOUBLE * average AS floor, trending AND place > 200 AS signal
    FROM ${priced_frames}
    WHERE base = 'USDT' AND period = 900
),
walk AS (
    SELECT quote, place, NULL::TIMESTAMPTZ AS open_at, NULL::DOUBLE AS open, NULL::DOUBLE AS target,
           NULL::TIMESTAMPTZ AS close_at, NULL::DOUBLE AS close
    FROM prices
    WHERE place = 200
    UNION ALL
    SELECT p.quote, p.place,
           CASE WHEN held THEN open_at WHEN signal THEN timestamp END,
           if(held, open, average),
           CASE
               WHEN NOT held THEN floor
               WHEN average < target THEN target
               ELSE greatest(floor, 1.0025e0 * greatest(floor, 1.0025e0 * greatest(floor, 1.0025e0 * target)))
           END,
           if(held AND average < target, timestamp, NULL),
           if(held AND average < target, average, NULL)
    FROM (SELECT *, open_at IS NOT NULL AND close_at IS NULL AS held FROM walk) w
    JOIN prices p ON p.quote = w.quote AND p.place = w.place + 1
)
SELECT * EXCLUDE (place)
FROM walk
WHERE open_at IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY quote, open_at)
