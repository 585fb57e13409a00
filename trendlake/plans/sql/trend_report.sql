SELECT quote, CAST(row_number() OVER (ORDER BY confidence DESC NULLS LAST, quote) AS INTEGER) AS rank, average,
       volatility_med AS volatility, ma10
FROM ${noon_standings}
WHERE fresh AND day_turnover > 3000 AND average > ma10 AND ma10 > ma_med AND ma_med > ma_long
