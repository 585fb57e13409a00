-- The whole book after each of the messages `wanted`; an empty book keeps one row without a level.
WITH levels AS (FROM ${book_writes} WHERE NOT deletes)
SELECT m.*, w.side, w.price, w.size
FROM wanted m
LEFT JOIN levels w
    ON w.market = m.market AND w.era = m.era AND w.n <= m.n AND m.n < coalesce(w.next_n, 9223372036854775807)
