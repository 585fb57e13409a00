SELECT base, period, timestamp, count(*) AS markets, count(*) FILTER (average > before) AS rising,
       count(*) FILTER (trending) AS trending,
       first(quote ORDER BY average / ma_med DESC, quote) FILTER (trending) AS leader,
       max(average / ma_med) FILTER (trending) AS leader_confidence
FROM (SELECT *, lag(average) OVER (PARTITION BY base, quote, period ORDER BY place) AS before FROM ${priced_frames})
GROUP BY base, period, timestamp
