-- The trades that tracking follows, with their market, the time from which ticks count, and their stop factor.
SELECT *, 'USDT_' || quote AS market, greatest(open_at, updated_at) AS since, 0.995::DOUBLE AS keep
FROM trades
WHERE base = 'USDT' AND close_at IS NULL
