WITH raised AS MATERIALIZED (SELECT t.* REPLACE (r.target AS target) FROM trades t JOIN ${ratchet_targets} r USING (id))
SELECT id, if(close_at < TIMESTAMPTZ '2024-03-05 13:00:00+00', 'archive', 'live') AS tier,
       if(tier = 'archive', DATE '1970-01-01' + CAST(floor(epoch(close_at) / 86400) AS INTEGER), NULL) AS day,
       * EXCLUDE (id)
FROM (WITH trades AS (FROM raised) FROM ${ledger_merge})
