WITH starts AS (FROM ${unclosed_trades} WHERE open IS NULL),
judged AS (
    SELECT *, CASE
                  WHEN bid < target THEN 'too_low'
                  WHEN (bid > 0 AND target = 0) OR bid / nullif(target, 0) > 1.015 THEN 'too_high'
                  WHEN (ask - bid) / bid <= 0.0025 THEN 'enter'
              END AS verdict,
           count(n) OVER (PARTITION BY id) AS seen
    FROM starts LEFT JOIN ${ticks_in_order} USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY verdict IS NULL, n) = 1
)
SELECT id, coalesce(verdict, 'waiting') AS decision, if(verdict IS NULL, NULL, ts) AS decided_at,
       if(verdict IS NULL, NULL, bid / nullif(target, 0)) AS bid_ratio, if(verdict IS NULL, seen, n - 1) AS waited,
       if(verdict = 'enter', ask, NULL) AS open, if(verdict = 'enter', 0.995::DOUBLE * ask, target) AS target
FROM judged
