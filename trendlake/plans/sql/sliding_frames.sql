-- Every candle with the indicators over the frames that end at it.
SELECT *, row_number() OVER series AS place,
       avg(average) OVER (series ROWS 5 PRECEDING) AS ma_short,
       avg(average) OVER (series ROWS 10 PRECEDING) AS ma10,
       avg(average) OVER (series ROWS 30 PRECEDING) AS ma_med,
       avg(average) OVER (series ROWS 200 PRECEDING) AS ma_long,
       sum(volume * average) OVER (series ROWS 30 PRECEDING) AS base_volume_med,
       max((high - low) / nullif(low, 0)) OVER (series ROWS 30 PRECEDING) AS volatility_med,
       coalesce(
           average > min(average) OVER (series ROWS 5 PRECEDING)
           AND average > ma_short AND ma_short > ma_med AND ma_med > ma_long,
           false
       ) AS trending
FROM candles
WINDOW series AS (PARTITION BY base, quote, period ORDER BY timestamp)
