WITH starts AS (FROM ${unclosed_trades} WHERE open IS NOT NULL),
changes AS (
    FROM starts JOIN ${ticks_in_order} USING (id)
    QUALIFY (abs(bid - coalesce(lag(bid) OVER (PARTITION BY id ORDER BY n), highest_bid)) <= 1e-10) IS NOT TRUE
),
traced AS (
    SELECT *, greatest(target, 0.995::DOUBLE * max(bid) OVER earlier) AS stop,
           CASE WHEN bid >= stop THEN 'follow' WHEN (ask - bid) / ask > 0.0025 THEN 'hold' ELSE 'exit' END AS action
    FROM changes
    WINDOW earlier AS (PARTITION BY id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, seq, msg_idx, ts, bid, stop, action
FROM traced
QUALIFY (n > min(n) FILTER (action = 'exit') OVER (PARTITION BY id)) IS NOT TRUE
