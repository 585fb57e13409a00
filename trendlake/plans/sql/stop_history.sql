WITH starts AS ${unclosed_trades},
steps AS MATERIALIZED ${ticks_and_raises},
caused AS (
    SELECT s.id, n, s.target, coalesce(ts, since) AS valid_from, seq, msg_idx,
           max(ended_at) OVER (PARTITION BY s.id) AS ended_at,
           CASE
               WHEN n = 0 THEN 'stored'
               WHEN status = 'open' AND lag(status) OVER in_order = 'pending' THEN 'entry'
               WHEN abs(s.target - lag(s.target) OVER in_order) > 1e-9 * abs(lag(s.target) OVER in_order)
                   THEN if(seq IS NULL, 'raise', 'trail')
           END AS cause
    FROM ${trade_states} s JOIN starts USING (id) LEFT JOIN steps USING (id, n)
    WINDOW in_order AS (PARTITION BY s.id ORDER BY n)
)
SELECT id, row_number() OVER in_order - 1 AS move_no, cause, target, valid_from,
       coalesce(lead(valid_from) OVER in_order, ended_at) AS valid_to, seq, msg_idx
FROM caused
WHERE cause IS NOT NULL
WINDOW in_order AS (PARTITION BY id ORDER BY n)
