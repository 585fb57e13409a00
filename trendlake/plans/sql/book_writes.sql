-- Each row that touches a level, with the next message of the same snapshot that touches its price.
SELECT *, kind = 'o' AND size < 1e-10 AS deletes,
       lead(n) OVER same_price AS next_n, lead(kind = 'o' AND size < 1e-10) OVER same_price AS next_deletes
FROM (SELECT DISTINCT * FROM book_events) JOIN ${book_messages} USING (market, seq, msg_idx, ts, kind)
WHERE kind IN ('i', 'o') AND side IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL
WINDOW same_price AS (PARTITION BY market, era, price ORDER BY n)
