-- The ticks that each of the `starts` sees, numbered in message order.
SELECT id, seq, msg_idx, ts, bid, ask, snapshots, row_number() OVER (PARTITION BY id ORDER BY seq, msg_idx) AS n
FROM starts JOIN ${tradable_ticks} USING (market)
WHERE ts >= since
