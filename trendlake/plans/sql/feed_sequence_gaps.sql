WITH kept AS MATERIALIZED (
    SELECT *, lag(seq) OVER (PARTITION BY market ORDER BY seq) AS before FROM ${judged_frames} WHERE verdict = 'kept'
),
snapshots AS (FROM kept WHERE len(list_filter(messages, lambda m: (m ->> 0) = 'i')) > 0)
SELECT k.market, k.before + 1 AS first_missing, k.seq - 1 AS last_missing, k.seq - k.before - 1 AS n_missing,
       s.seq AS repaired_seq, s.received_at AS repaired_at
FROM kept k ASOF LEFT JOIN snapshots s ON s.market = k.market AND s.seq >= k.seq
WHERE n_missing > 0
