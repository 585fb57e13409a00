-- The ticks and raises that each of the `starts` meets, numbered in time order.
WITH events AS (
    SELECT id, ts, seq, msg_idx, bid, ask FROM ${ticks_in_order}
    UNION ALL
    SELECT id, ts, NULL, NULL, average, NULL
    FROM (
        SELECT *, to_timestamp(epoch(TIMESTAMPTZ '2024-03-05 12:00:00+00') + 300 * unnest(range(1, 25))) AS ts
        FROM starts
    ) s
    ASOF JOIN (FROM candles WHERE base = 'USDT' AND period = 900) c ON c.quote = s.quote AND c.timestamp <= s.ts
    WHERE ts > since
)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq NULLS FIRST, msg_idx) AS n, n AS era FROM events
