SELECT quote, as_of AS timestamp, average, confidence
FROM ${noon_standings}
WHERE fresh AND day_volume > 3000 AND average > ma10 AND ma10 > ma_med AND ma_med > ma_long
