WITH judged AS (
    SELECT average, lead(average, 4) OVER series / average AS ratio,
           MAP {
               5: avg(average) OVER (series ROWS 5 PRECEDING),
               10: avg(average) OVER (series ROWS 10 PRECEDING),
               20: avg(average) OVER (series ROWS 20 PRECEDING),
               30: avg(average) OVER (series ROWS 30 PRECEDING),
               50: avg(average) OVER (series ROWS 50 PRECEDING),
               100: avg(average) OVER (series ROWS 100 PRECEDING),
               200: avg(average) OVER (series ROWS 200 PRECEDING)
           } AS means
    FROM candles
    WHERE base = 'USDT' AND period = 900 AND average > 0
    WINDOW series AS (PARTITION BY quote ORDER BY timestamp)
    QUALIFY row_number() OVER series > 200 AND ratio IS NOT NULL
),
lengths AS (
    SELECT *, unnest([100, 200]) AS long_rows
    FROM (SELECT *, unnest([20, 30, 50]) AS med_rows FROM (SELECT unnest([5, 10]) AS short_rows))
)
SELECT short_rows, med_rows, long_rows, count(ratio) AS signals, count(*) FILTER (ratio > 1) AS wins,
       avg(ratio) AS mean_ratio
FROM lengths
LEFT JOIN judged
    ON average > means[short_rows] AND means[short_rows] > means[med_rows] AND means[med_rows] > means[long_rows]
GROUP BY short_rows, med_rows, long_rows
