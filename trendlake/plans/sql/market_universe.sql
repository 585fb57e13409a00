WITH entries AS (
    SELECT fetch_id, run_at, string_split(entry.key, '_') AS tokens,
           coalesce(json_type(entry.value, '$.id') IN ('BIGINT', 'UBIGINT'), false) AS has_id
    FROM raw_tickers, json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) AS entry
    QUALIFY bool_and(has_id) OVER (PARTITION BY fetch_id)
)
SELECT tokens[1] AS base, tokens[2] AS quote, min(run_at) AS first_listed, max(run_at) AS last_listed,
       count(DISTINCT run_at) AS runs
FROM entries
WHERE tokens[1] = 'USDT' AND len(tokens) > 1
GROUP BY ALL
