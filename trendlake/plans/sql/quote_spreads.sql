SELECT DISTINCT market, seq, msg_idx, ts,
       (ask - bid) / nullif(bid, 0) AS entry_spread, (ask - bid) / nullif(ask, 0) AS exit_spread,
       entry_spread > 0.0025 AS entry_too_wide, exit_spread > 0.0025 AS exit_too_wide
FROM ticks
