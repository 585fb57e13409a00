-- The closed trades that have usable prices.
SELECT *, close / open AS ratio FROM trades WHERE close_at IS NOT NULL AND open > 0 AND close > 0
