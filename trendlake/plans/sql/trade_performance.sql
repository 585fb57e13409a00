SELECT CASE grouping(quote, day) WHEN 0 THEN 'day' WHEN 1 THEN 'quote' ELSE 'base' END AS scope, base, quote, day,
       count(*) AS n_trades, count(*) FILTER (close > open) AS wins, count(*) FILTER (close < open) AS losses,
       avg(ratio) AS mean_ratio, median(ratio) AS median_ratio, max(ratio) AS best_ratio, min(ratio) AS worst_ratio
FROM (SELECT *, CAST(make_timestamp(epoch_us(close_at)) AS DATE) AS day FROM ${settled_trades})
GROUP BY base, ROLLUP (quote, day)
