SELECT id, market, seq, msg_idx, ts, bid, ask
FROM trades JOIN (SELECT DISTINCT * FROM ticks) ON market = base || '_' || quote
WHERE ts >= open_at AND (close_at IS NULL OR ts <= close_at)
