WITH stood AS (
    SELECT *, epoch_us(ts) AS since, lead(epoch_us(ts)) OVER (PARTITION BY market ORDER BY ts, seq, msg_idx) AS until
    FROM (SELECT DISTINCT * FROM ticks)
    QUALIFY bid > 0 AND ask > 0
),
parts AS (
    SELECT market, hour, (ask - bid) / bid AS spread, least(until, hour + 3600000000) - greatest(since, hour) AS us
    FROM (SELECT *, unnest(range(since - since % 3600000000, until, 3600000000)) AS hour FROM stood)
)
SELECT market, make_timestamptz(hour) AS hour_start, sum(us) / 1e6 AS quoted_seconds,
       sum(if(spread <= 0.0025, us, 0)) / 1e6 AS tradable_seconds, sum(spread * us) / sum(us) AS mean_spread
FROM parts
WHERE us > 0
GROUP BY market, hour
