WITH starts AS ${unclosed_trades},
steps AS MATERIALIZED ${ticks_and_raises},
audited AS (
    SELECT s.id, t.n, ts, bid, target AS stop, coalesce(abs(bid - last_bid) <= 1e-10, false) AS unchanged,
           (ask - bid) / ask > 0.0025 AS wide,
           count(*) FILTER (bid >= target) OVER (PARTITION BY s.id ORDER BY t.n) AS spell,
           max(t.n) OVER (PARTITION BY s.id) AS last_n
    FROM ${trade_states} s JOIN steps t ON t.id = s.id AND t.n = s.n + 1
    WHERE status = 'open' AND ask IS NOT NULL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY spell) AS spell_no, min(ts) AS started_at, max(ts) AS last_at,
       arg_min(stop, n) AS first_stop, min(bid / stop) AS worst_ratio, count(*) AS n_ticks,
       count(*) FILTER (unchanged) AS n_unchanged, count(*) FILTER (wide AND NOT unchanged) AS n_wide,
       CASE
           WHEN bool_or(NOT unchanged AND NOT wide) THEN 'closed'
           WHEN max(n) < max(last_n) THEN 'recovered'
           ELSE 'ongoing'
       END AS outcome
FROM audited
WHERE bid < stop
GROUP BY id, spell
