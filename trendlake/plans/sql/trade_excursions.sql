SELECT id, count(bid) AS n_ticks, max(bid) / open AS best_ratio, min(bid) / open AS worst_ratio,
       first(ts ORDER BY bid DESC, ts) AS best_at, close / max(bid) AS kept_ratio
FROM ${settled_trades} LEFT JOIN (FROM ${route_ticks} WHERE bid > 0) USING (id)
GROUP BY id, open, close
