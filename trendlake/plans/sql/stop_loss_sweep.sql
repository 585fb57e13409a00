WITH starts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, 1 - stop_bps / 10000 AS keep
    FROM (SELECT *, unnest([25, 50, 100, 200]) AS stop_bps FROM ${entries_as_trades})
),
steps AS MATERIALIZED (SELECT *, n AS era FROM ${ticks_in_order})
SELECT quote, stop_bps, count(*) AS entered, count(t.close) AS closed, count(*) FILTER (t.close / t.open > 1) AS wins,
       avg(t.close / t.open) AS mean_ratio
FROM ${stepped_trades} t JOIN starts USING (id)
WHERE t.open IS NOT NULL
GROUP BY quote, stop_bps
