SELECT id,
       arg_max(base, rank) AS base,
       arg_max(quote, rank) AS quote,
       arg_max(open_at, rank) AS open_at,
       arg_max(close_at, rank) AS close_at,
       arg_max(updated_at, rank) AS updated_at,
       arg_max(open_average, rank) AS open_average,
       arg_max(target, rank) AS target,
       arg_max(open, rank) AS open,
       arg_max(close, rank) AS close,
       arg_max(highest_bid, rank) AS highest_bid
FROM (
    SELECT *, 'insert' AS op, -4294967296 AS rank FROM trades
    UNION ALL BY NAME
    SELECT *, trade_id AS id, version AS rank FROM trade_changes WHERE op IN ('insert', 'update', 'delete')
)
GROUP BY id
HAVING bool_or(op = 'insert') AND NOT bool_or(op = 'delete')
