WITH RECURSIVE starts AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY quote, since) AS id, 0.995::DOUBLE AS keep FROM ${entries_as_trades}
),
steps AS MATERIALIZED (
    SELECT id, ts, bid, ask, row_number() OVER (PARTITION BY id ORDER BY ts, seq, msg_idx) AS era, era AS n
    FROM ${ticks_in_order}
),
outcomes AS MATERIALIZED (SELECT t.*, quote, since FROM ${stepped_trades} t JOIN starts USING (id)),
admitted AS (
    SELECT min(id) AS id FROM starts GROUP BY quote
    UNION ALL
    SELECT min(s.id)
    FROM admitted JOIN outcomes o USING (id) JOIN starts s ON s.quote = o.quote AND s.since > o.ended_at
    GROUP BY s.quote
)
SELECT quote, since AS timestamp, status, open_at, open, target, ended_at, close FROM outcomes JOIN admitted USING (id)
