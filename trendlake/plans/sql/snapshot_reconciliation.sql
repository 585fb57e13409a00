WITH wanted AS (FROM ${book_messages} QUALIFY lead(kind) OVER (PARTITION BY market ORDER BY n) = 'i'),
rebuilt AS (SELECT market, n + 1 AS n, price, side, size FROM ${books_after}),
sent AS (SELECT market, n, price, side, size FROM ${book_writes} WHERE kind = 'i')
SELECT market, seq, msg_idx,
       count(*) FILTER (r.side = s.side AND r.size = s.size) AS matched,
       count(*) FILTER (r.side <> s.side OR r.size <> s.size) AS changed,
       count(s.side) FILTER (r.side IS NULL) AS missing, count(r.side) FILTER (s.side IS NULL) AS stale
FROM rebuilt r
FULL JOIN sent s USING (market, n, price)
JOIN (FROM ${book_messages} QUALIFY n > min(n) OVER (PARTITION BY market)) USING (market, n)
GROUP BY market, seq, msg_idx
