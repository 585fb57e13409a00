WITH wanted AS (
    SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS bucket
    FROM ${book_messages}
    QUALIFY n = max(n) OVER (PARTITION BY market, bucket)
)
SELECT market, bucket,
       coalesce(sum(price * size) FILTER (side = 'bid' AND price * 1000 >= best_bid * 995), 0) AS bid_depth,
       coalesce(sum(price * size) FILTER (side = 'ask' AND price * 1000 <= best_ask * 1005), 0) AS ask_depth
FROM (
    SELECT *, max(price) FILTER (side = 'bid') OVER book AS best_bid,
           min(price) FILTER (side = 'ask') OVER book AS best_ask
    FROM ${books_after}
    WINDOW book AS (PARTITION BY market, bucket)
)
GROUP BY market, bucket
