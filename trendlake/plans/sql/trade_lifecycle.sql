WITH starts AS ${unclosed_trades},
steps AS MATERIALIZED (SELECT *, n AS era FROM ${ticks_in_order})
SELECT id, status, open_at, open, target, highest_bid, updated_at, close_at, close FROM ${stepped_trades}
