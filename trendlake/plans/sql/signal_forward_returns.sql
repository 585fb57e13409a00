SELECT e.quote, e.timestamp, horizon_hours, confidence,
       if(c.timestamp > due - INTERVAL 30 MINUTE, c.average, NULL) AS later_average,
       later_average / nullif(e.average, 0) AS return_ratio
FROM (
    SELECT *, timestamp + to_hours(horizon_hours) AS due
    FROM (SELECT *, unnest([1, 2, 4]) AS horizon_hours FROM shortlist_entries)
) e
ASOF LEFT JOIN (FROM candles WHERE base = 'USDT' AND period = 900 AND average > 0) c
    ON c.quote = e.quote AND c.timestamp <= e.due
