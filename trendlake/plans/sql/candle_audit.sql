SELECT base, quote, period, count(*) AS n_candles,
       count(*) FILTER (incomplete) AS incomplete, count(*) FILTER (not_positive) AS not_positive,
       count(*) FILTER (inverted) AS inverted, count(*) FILTER (outside_range) AS outside_range,
       count(*) FILTER (volume < 0) AS negative_volume, count(*) FILTER (off_grid) AS off_grid,
       count(*) FILTER (incomplete OR not_positive OR inverted OR outside_range OR volume < 0 OR off_grid) AS faulty
FROM (
    SELECT *, high + low + open + close + average + volume IS NULL AS incomplete,
           high <= 0 OR low <= 0 OR open <= 0 OR close <= 0 OR average <= 0 AS not_positive,
           high < low AS inverted,
           high >= low AND NOT (
               open BETWEEN low AND high AND close BETWEEN low AND high AND average BETWEEN low AND high
           ) AS outside_range,
           if(period > 0, epoch_us(timestamp) % (CAST(period AS BIGINT) * 1000000) <> 0, true) AS off_grid
    FROM candles
)
GROUP BY base, quote, period
