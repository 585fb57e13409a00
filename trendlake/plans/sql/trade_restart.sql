WITH early AS (
    FROM ticks QUALIFY max(ts) OVER (PARTITION BY market ORDER BY seq, msg_idx) < TIMESTAMPTZ '2024-03-05 12:30:00+00'
)
FROM (WITH ticks AS (FROM early) SELECT id, status AS status_at_stop, target AS target_at_stop FROM ${trade_lifecycle})
JOIN ${trade_lifecycle} USING (id)
