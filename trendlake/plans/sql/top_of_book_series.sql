WITH wanted AS ${book_messages}
SELECT market, seq, msg_idx, ts, kind,
       CAST(max(price) FILTER (side = 'bid') AS DOUBLE) AS bid, arg_max(size, price) FILTER (side = 'bid') AS bid_size,
       CAST(min(price) FILTER (side = 'ask') AS DOUBLE) AS ask, arg_min(size, price) FILTER (side = 'ask') AS ask_size
FROM ${books_after}
GROUP BY market, seq, msg_idx, ts, kind
