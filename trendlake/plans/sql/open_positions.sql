SELECT id, quote, if(open IS NULL, 'pending', 'open') AS status, target, ts AS marked_at, bid,
       bid / nullif(open, 0) AS value_ratio, bid / nullif(target, 0) AS stop_ratio
FROM ${unclosed_trades}
LEFT JOIN (FROM ticks WHERE bid > 0 AND ts <= TIMESTAMPTZ '2024-03-05 12:00:00+00') USING (market)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, msg_idx DESC) = 1
