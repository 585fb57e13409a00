WITH early AS (FROM book_events WHERE ts <= TIMESTAMPTZ '2024-03-04 12:00:00+00')
SELECT market, price, side, size
FROM (WITH book_events AS (FROM early) FROM ${final_books})
WHERE price IS NOT NULL
