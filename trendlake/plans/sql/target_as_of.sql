WITH lives AS (
    SELECT id, base, quote, open_at AS start_at, target AS stored FROM trades WHERE close_at IS NULL
    UNION ALL
    SELECT trade_id, base, quote, changed_at, NULL
    FROM trade_changes
    WHERE op = 'insert' AND trade_id NOT IN (SELECT id FROM trades)
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version) = 1
),
ends AS (
    SELECT trade_id AS id, min(changed_at) AS end_at
    FROM trade_changes
    WHERE op = 'delete' OR close_at IS NOT NULL
    GROUP BY ALL
),
writes AS (
    SELECT trade_id, changed_at, arg_max(target, version) AS written
    FROM trade_changes
    WHERE target IS NOT NULL
    GROUP BY ALL
)
SELECT id, seq, msg_idx, ts, bid, coalesce(written, stored) AS target, bid < target AS breached
FROM (
    FROM lives LEFT JOIN ends USING (id) JOIN (SELECT DISTINCT * FROM ticks) ON market = base || '_' || quote
    WHERE ts >= start_at AND (end_at IS NULL OR ts <= end_at)
)
ASOF LEFT JOIN writes ON trade_id = id AND changed_at <= ts
