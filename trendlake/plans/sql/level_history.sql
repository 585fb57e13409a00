WITH messages AS MATERIALIZED ${book_messages}
SELECT w.market, w.seq, w.msg_idx, price, side, size, e.seq AS end_seq, e.msg_idx AS end_msg_idx,
       CASE WHEN e.kind = 'i' THEN 'snapshot' WHEN next_deletes THEN 'delete' WHEN e.kind = 'o' THEN 'update' END
           AS ended_by
FROM ${book_writes} w
JOIN (SELECT market, era, max(n) + 1 AS next_era FROM messages GROUP BY ALL) USING (market, era)
LEFT JOIN messages e ON e.market = w.market AND e.n = coalesce(next_n, next_era)
WHERE NOT deletes
