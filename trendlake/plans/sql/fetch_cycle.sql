WITH landed AS (FROM raw_tickers WHERE run_at <= TIMESTAMPTZ '2024-03-05 14:00:00+00'),
listed AS (WITH raw_tickers AS (FROM landed) SELECT quote FROM ${market_universe}),
wanted AS (
    FROM raw_charts SEMI JOIN listed USING (quote)
    WHERE base = 'USDT' AND period = 900 AND run_at <= TIMESTAMPTZ '2024-03-05 14:00:00+00'
),
seen AS (WITH raw_charts AS (FROM wanted) SELECT *, TIMESTAMPTZ '2024-03-05 14:00:00+00' AS as_of FROM ${kept_candles}),
judged AS ${standings},
stops AS (
    SELECT t.quote, max(if(s.quote IS NULL, t.target, greatest(s.target, 1.0025::DOUBLE * t.target))) AS trade_target
    FROM trades t LEFT JOIN judged s ON s.quote = t.quote
    WHERE base = 'USDT' AND close_at IS NULL
    GROUP BY t.quote
)
SELECT quote, coalesce(added, 0) AS added, average, target, confidence, trade_target
FROM listed
FULL JOIN (FROM judged WHERE outcome = 'passed') USING (quote)
LEFT JOIN (SELECT quote, count(run_at) AS added FROM seen GROUP BY quote) USING (quote)
LEFT JOIN stops USING (quote)
