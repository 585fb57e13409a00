WITH starts AS ${unclosed_trades},
steps AS MATERIALIZED ${ticks_and_raises}
SELECT id, status, open_at, open, target, highest_bid, updated_at, close_at, close FROM ${stepped_trades}
