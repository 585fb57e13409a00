-- The sliding frames over the candles that have a positive price.
WITH priced AS (FROM candles WHERE average > 0)
FROM (WITH candles AS (FROM priced) FROM ${sliding_frames})
