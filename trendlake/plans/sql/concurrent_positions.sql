SELECT base, ts, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       CAST(sum(sum(step)) OVER (PARTITION BY base ORDER BY ts) AS BIGINT) AS held
FROM (
    SELECT base, unnest([open_at, close_at]) AS ts, unnest([1, -1]) AS step
    FROM trades
    WHERE open IS NOT NULL AND (close_at IS NULL OR close_at > open_at)
)
WHERE ts IS NOT NULL
GROUP BY base, ts
