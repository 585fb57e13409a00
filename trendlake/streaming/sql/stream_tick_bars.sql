SELECT market, to_timestamp(floor(epoch(ts) / 900) * 900) AS bar_start, first(bid ORDER BY seq, msg_idx) AS open,
       max(bid) AS high, min(bid) AS low, last(bid ORDER BY seq, msg_idx) AS close, count(*) AS n_ticks,
       count(*) FILTER ((ask - bid) / bid > 0.0025) AS wide_ticks
FROM (SELECT DISTINCT * FROM ticks WHERE bid > 0)
GROUP BY 1, 2
