SELECT id, 'resumed' AS origin, base, quote, open_at, updated_at, open_average, target, open FROM ${unclosed_trades}
UNION ALL
SELECT coalesce(greatest((SELECT max(id) FROM trades), (SELECT max(trade_id) FROM trade_changes)), 0)
           + row_number() OVER (ORDER BY confidence DESC, quote),
       'admitted', 'USDT', quote, TIMESTAMPTZ '2024-03-05 12:02:00+00', TIMESTAMPTZ '2024-03-05 12:02:00+00',
       average, target, NULL
FROM ${consume_shortlist} ANTI JOIN ${unclosed_trades} USING (quote)
WHERE timestamp = (SELECT max(timestamp) FROM shortlist_entries WHERE timestamp <= TIMESTAMPTZ '2024-03-05 12:02:00+00')
