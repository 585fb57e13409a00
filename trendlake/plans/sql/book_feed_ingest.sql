WITH kept AS MATERIALIZED (FROM ${feed_messages} WHERE verdict = 'kept'),
sides AS (
    SELECT frame_id, msg_idx, unnest(['ask', 'bid']) AS side, unnest(json_extract(msg, '$[1].orderBook[*]')) AS levels
    FROM kept
    WHERE kind = 'i'
),
levels AS (
    SELECT frame_id, msg_idx, side, level.key AS price, level.value AS size
    FROM (SELECT * EXCLUDE (levels), unnest(map_entries(CAST(levels AS MAP(VARCHAR, VARCHAR)))) AS level FROM sides)
    QUALIFY side = max(side) OVER (PARTITION BY frame_id, msg_idx, level.key)
    UNION ALL
    SELECT frame_id, msg_idx, if((msg ->> 1) = '1', 'bid', 'ask'), msg ->> 2, msg ->> 3 FROM kept WHERE kind = 'o'
)
SELECT market, seq, msg_idx, coalesce(sent_at, received_at) AS ts, kind, side,
       CAST(price AS DECIMAL(28, 8)) AS price, CAST(size AS DOUBLE) AS size
FROM kept LEFT JOIN levels USING (frame_id, msg_idx)
