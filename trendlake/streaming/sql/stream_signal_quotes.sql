SELECT quote, timestamp, count(ts) AS n_ticks, count(*) FILTER (enterable) AS n_enterable,
       min(ts) FILTER (enterable) AS first_enterable_at, min(ask) FILTER (enterable) AS best_ask
FROM (
    SELECT *, target > 0 AND bid >= target AND bid / nullif(target, 0) <= 1.015 AND (ask - bid) / bid <= 0.0025
               AS enterable
    FROM shortlist_entries
    LEFT JOIN ${tradable_ticks}
        ON market = 'USDT_' || quote AND ts >= timestamp AND ts < timestamp + INTERVAL 120 SECOND
)
GROUP BY quote, timestamp
