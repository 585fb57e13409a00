SELECT market, seq, msg_idx, ts, bid, ask, lag(bid) OVER (PARTITION BY market ORDER BY seq, msg_idx) AS previous_bid
FROM ${tradable_ticks}
QUALIFY abs(bid - previous_bid) > 1e-10
