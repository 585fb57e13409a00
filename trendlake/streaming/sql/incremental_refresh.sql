WITH RECURSIVE cycles AS (SELECT run_at AS as_of, row_number() OVER (ORDER BY run_at) AS n FROM raw_charts GROUP BY 1),
seen AS (SELECT k.*, as_of FROM ${kept_candles} k JOIN cycles ON run_at IS NULL OR run_at <= as_of),
judged AS MATERIALIZED ${standings},
stops AS (
    SELECT quote, target, 0::BIGINT AS n FROM trades WHERE base = 'USDT' AND close_at IS NULL
    UNION ALL
    SELECT t.quote, if(s.quote IS NULL, t.target, greatest(s.target, 1.0025::DOUBLE * t.target)), c.n
    FROM stops t JOIN cycles c ON c.n = t.n + 1 LEFT JOIN judged s ON s.quote = t.quote AND s.as_of = c.as_of
)
SELECT as_of AS run_at, quote, average, target, confidence, trade_target
FROM (FROM judged WHERE outcome = 'passed')
FULL JOIN (SELECT as_of, quote, max(target) AS trade_target FROM stops JOIN cycles USING (n) GROUP BY ALL)
    USING (as_of, quote)
