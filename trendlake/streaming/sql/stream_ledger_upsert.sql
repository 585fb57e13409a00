SELECT base, quote, count(*) FILTER (close_at IS NULL AND open IS NULL) AS n_pending,
       count(open) FILTER (close_at IS NULL) AS n_open, count(close_at) AS n_closed,
       avg(close / nullif(open, 0)) FILTER (close_at IS NOT NULL AND open > 0 AND close > 0) AS mean_ratio
FROM ${ledger_merge}
WHERE base IS NOT NULL AND quote IS NOT NULL
GROUP BY base, quote
