SELECT quote, timestamp, average - ma10 AS diff, average, ma10, ma_med AS ma30, ma_long AS ma200,
       ma10 > ma30 AND ma30 > ma200 AS f
FROM ${noon_standings} SEMI JOIN watchlist USING (quote)
