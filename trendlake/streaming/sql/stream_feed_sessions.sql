WITH silences AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY market ORDER BY received_at) AS us
    FROM (SELECT DISTINCT frame_id, market, received_at FROM raw_frames)
)
SELECT market, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS frames
FROM (SELECT *, count(*) FILTER (us > 120000000) OVER (PARTITION BY market ORDER BY received_at) AS spell FROM silences)
GROUP BY market, spell
