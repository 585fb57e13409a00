-- The trading rules, one step at a time: where each of the `starts` stands after each of its `steps`, by n.
-- A step without an ask raises the stop from the candle price in its bid. A pending trade is judged once per era.
WITH RECURSIVE states AS (
    SELECT id, 0::BIGINT AS n, keep, if(open IS NULL, 'pending', 'open') AS status, open_at, open, target, highest_bid,
           updated_at, NULL::TIMESTAMPTZ AS ended_at, close, highest_bid AS last_bid, -1::BIGINT AS judged_era
    FROM starts
    UNION ALL
    SELECT id, n + 1, keep,
           if(event IN ('open', 'closed', 'too_low', 'too_high'), event, status),
           if(event = 'open', ts, open_at),
           if(event = 'open', ask, open),
           CASE event
               WHEN 'open' THEN keep * ask
               WHEN 'follow' THEN greatest(target, keep * bid)
               WHEN 'raise' THEN greatest(1.0025::DOUBLE * target, keep * bid)
               ELSE target
           END,
           if(event = 'follow', bid, highest_bid),
           if(event = 'follow', ts, updated_at),
           if(event IN ('closed', 'too_low', 'too_high'), ts, NULL),
           if(event = 'closed', bid, close),
           if(event = 'raise', last_bid, bid),
           if(event = 'wait', era, judged_era)
    FROM (
        SELECT s.*, t.ts, t.bid, t.ask, t.era,
               CASE
                   WHEN ask IS NULL THEN 'raise'
                   WHEN status = 'pending' THEN CASE
                       WHEN era = judged_era THEN 'skip'
                       WHEN bid < target THEN 'too_low'
                       WHEN target = 0 THEN 'too_high'
                       WHEN bid / target > 1.015 THEN 'too_high'
                       WHEN (ask - bid) / bid > 0.0025 THEN 'wait'
                       ELSE 'open'
                   END
                   WHEN abs(bid - last_bid) <= 1e-10 THEN 'skip'
                   WHEN bid >= target THEN 'follow'
                   WHEN (ask - bid) / ask > 0.0025 THEN 'hold'
                   ELSE 'closed'
               END AS event
        FROM states s JOIN steps t ON t.id = s.id AND t.n = s.n + 1
        WHERE s.ended_at IS NULL
    )
)
SELECT *, if(status = 'closed', ended_at, NULL) AS close_at FROM states
