WITH RECURSIVE prices AS MATERIALIZED (SELECT base, quote, period, timestamp, average, place FROM ${priced_frames}),
means AS (
    SELECT base, quote, period, timestamp, place, average AS ema_short, average AS ema_med, average AS ema_long
    FROM prices
    WHERE place = 1
    UNION ALL
    SELECT p.base, p.quote, p.period, p.timestamp, p.place, 2 / 7 * average + 5 / 7 * ema_short,
           2 / 32 * average + 30 / 32 * ema_med, 2 / 202 * average + 200 / 202 * ema_long
    FROM means m
    JOIN prices p ON p.base = m.base AND p.quote = m.quote AND p.period = m.period AND p.place = m.place + 1
)
SELECT * EXCLUDE (place) FROM means
