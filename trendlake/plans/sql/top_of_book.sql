SELECT market,
       CAST(max(price) FILTER (side = 'bid') AS DOUBLE) AS bid, arg_max(size, price) FILTER (side = 'bid') AS bid_size,
       CAST(min(price) FILTER (side = 'ask') AS DOUBLE) AS ask, arg_min(size, price) FILTER (side = 'ask') AS ask_size,
       count(*) FILTER (side = 'bid') AS bid_levels, count(*) FILTER (side = 'ask') AS ask_levels
FROM ${final_books}
GROUP BY market
