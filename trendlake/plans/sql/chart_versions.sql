-- Every candle in every accepted response.
SELECT run_at, fetch_id, CAST(place - 1 AS INTEGER) AS element_idx, base, quote, period,
       to_timestamp(TRY_CAST(element ->> 'date' AS BIGINT) // 1000) AS timestamp,
       CAST(element ->> 'high' AS DOUBLE) AS high, CAST(element ->> 'low' AS DOUBLE) AS low,
       CAST(element ->> 'open' AS DOUBLE) AS open, CAST(element ->> 'close' AS DOUBLE) AS close,
       CAST(element ->> 'weightedAverage' AS DOUBLE) AS average, CAST(element ->> 'volume' AS DOUBLE) AS volume
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM ${chart_responses}
    WHERE error IS NULL
)
WHERE epoch(timestamp) > 0
