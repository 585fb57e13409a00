WITH timely AS (
    FROM raw_frames
    WHERE frame_id IN (
        SELECT frame_id
        FROM ${judged_frames}
        WHERE verdict = 'kept'
        QUALIFY seq = max(seq) OVER (PARTITION BY market ORDER BY received_at, frame_id)
    )
)
FROM (WITH raw_frames AS (FROM timely) FROM ${trade_tracking})
