WITH book_events AS MATERIALIZED ${book_feed_ingest},
ticks AS MATERIALIZED ${top_of_book_series},
starts AS ${unclosed_trades},
steps AS MATERIALIZED (SELECT *, snapshots AS era FROM ${ticks_in_order})
SELECT id, status, open_at, open, target, highest_bid, updated_at, close_at, close FROM ${stepped_trades}
