SELECT quote, n_candles, timestamp AS newest, min_average
FROM ${noon_standings}
WHERE outcome NOT IN ('instrument', 'freshness', 'price', 'completeness')
