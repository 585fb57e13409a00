SELECT base, quote, width AS period, to_timestamp(floor(epoch(c.timestamp) / width) * width) AS timestamp,
       max(high) AS high, min(low) AS low,
       first(open ORDER BY c.timestamp) FILTER (open IS NOT NULL) AS open,
       last(close ORDER BY c.timestamp) FILTER (close IS NOT NULL) AS close,
       sum(average * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0 AND average IS NOT NULL) AS average,
       sum(volume) AS volume, count(*) AS n_candles
FROM (SELECT *, unnest([3600, 14400, 86400]) AS width FROM candles WHERE period = 900) c
GROUP BY 1, 2, 3, 4
