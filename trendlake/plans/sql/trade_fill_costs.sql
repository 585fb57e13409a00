WITH inside AS (
    SELECT id, market, open_at, close_at, close / open AS paper_ratio
    FROM trades
    JOIN (SELECT market, min(ts) AS first, max(ts) AS last FROM book_events GROUP BY market) ON market = 'USDT_' || quote
    WHERE base = 'USDT' AND open > 0 AND close > 0 AND first <= open_at AND open_at <= close_at AND close_at <= last
),
messages AS MATERIALIZED ${book_messages},
moments AS MATERIALIZED (
    SELECT id, market, side, max(n) AS n
    FROM (SELECT id, market, unnest(['ask', 'bid']) AS side, unnest([open_at, close_at]) AS moment FROM inside)
    JOIN messages USING (market)
    WHERE ts <= moment
    GROUP BY ALL
),
wanted AS (FROM messages SEMI JOIN moments USING (market, n)),
offered AS MATERIALIZED (
    SELECT id, side, price::DOUBLE AS price, size,
           coalesce(sum(price::DOUBLE * size) OVER better, 0) AS money_before,
           coalesce(sum(size) OVER better, 0) AS coins_before
    FROM moments JOIN ${books_after} USING (market, n, side)
    WHERE price > 0 AND size > 0
    WINDOW better AS (
        PARTITION BY id, side ORDER BY if(side = 'ask', price, -price) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
bought AS (
    SELECT id, stake, paper_ratio,
           if(sum(price * size) >= stake, sum(least(size, greatest(stake - money_before, 0) / price)), NULL) AS coins
    FROM (SELECT *, unnest([100, 1000, 10000]) AS stake FROM inside)
    LEFT JOIN (FROM offered WHERE side = 'ask') USING (id)
    GROUP BY id, stake, paper_ratio
),
sold AS (
    SELECT id, stake, paper_ratio, coins,
           if(sum(size) >= coins, sum(price * least(size, greatest(coins - coins_before, 0))), NULL) AS proceeds
    FROM bought LEFT JOIN (FROM offered WHERE side = 'bid') USING (id)
    GROUP BY id, stake, paper_ratio, coins
)
SELECT id, stake,
       CASE WHEN coins IS NULL THEN 'no_entry' WHEN proceeds IS NULL THEN 'no_exit' ELSE 'filled' END AS outcome,
       coins, proceeds / stake AS fill_ratio, paper_ratio
FROM sold
