SELECT *, greatest(1, max(equity) OVER (PARTITION BY base ORDER BY close_at, id)) AS peak
FROM (
    SELECT id, base, close_at, 1 + sum(ratio - 1) OVER (PARTITION BY base ORDER BY close_at, id) AS equity
    FROM ${settled_trades}
)
