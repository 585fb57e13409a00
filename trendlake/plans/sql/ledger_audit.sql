SELECT id, fault, base, quote
FROM (
    SELECT id, base, quote, unnest(['overlap', 'unpriced', 'reversed', 'no_last_bid', 'silent']) AS fault,
           unnest([
               EXISTS (
                   FROM trades o
                   WHERE o.base = t.base AND o.quote = t.quote AND (o.open_at, o.id) < (t.open_at, t.id)
                     AND (o.close_at IS NULL OR o.close_at > t.open_at)
               ),
               close_at IS NOT NULL AND (open IS NULL OR close IS NULL),
               close_at < open_at,
               close_at IS NULL AND open IS NOT NULL AND highest_bid IS NULL,
               close_at IS NULL AND greatest(open_at, updated_at) <= TIMESTAMPTZ '2024-03-05 11:30:00+00'
           ]) AS found
    FROM trades t
)
WHERE found
