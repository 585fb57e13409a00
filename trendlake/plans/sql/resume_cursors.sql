WITH landed AS (FROM raw_tickers WHERE run_at <= TIMESTAMPTZ '2024-03-05 12:05:00+00'),
listed AS (
    WITH raw_tickers AS (FROM landed)
    SELECT base, quote, TIMESTAMPTZ '2024-03-05 12:05:00+00' AS end_at FROM ${market_universe}
)
SELECT l.base, l.quote,
       coalesce(max(c.timestamp) + INTERVAL 900 SECOND, end_at - INTERVAL 360000 SECOND) AS start_at,
       end_at, count(c.timestamp) = 0 AS is_new
FROM listed l
LEFT JOIN candles c ON c.base = l.base AND c.quote = l.quote AND c.period = 900 AND c.timestamp <= end_at
GROUP BY l.base, l.quote, end_at
