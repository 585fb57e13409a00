-- Every pair that correlated_pairs looks for, and every usable quote paired with itself.
WITH last_day AS (
    FROM ${period_returns}
    WHERE timestamp BETWEEN TIMESTAMPTZ '2024-03-04 12:00:00+00' AND TIMESTAMPTZ '2024-03-05 11:45:00+00'
      AND epoch_us(timestamp) % 900000000 = 0
    WINDOW coin AS (PARTITION BY quote)
    QUALIFY count(*) OVER coin = 96 AND min(own) OVER coin < max(own) OVER coin
)
SELECT a.quote AS quote_a, b.quote AS quote_b, corr(a.own, b.own) AS correlation
FROM last_day a JOIN last_day b ON a.timestamp = b.timestamp AND a.quote <= b.quote
GROUP BY ALL
HAVING correlation >= 0.9
