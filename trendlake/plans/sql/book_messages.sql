-- Each message from its market's first snapshot on, numbered as n, with the n of the snapshot that it builds on.
SELECT *, max(n) FILTER (kind = 'i') OVER (PARTITION BY market ORDER BY n) AS era
FROM (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY seq, msg_idx) AS n
    FROM (SELECT DISTINCT market, seq, msg_idx, ts, kind FROM book_events)
)
QUALIFY era IS NOT NULL
