-- Every message of every data frame, with its own time if it has one.
SELECT *, CAST(place - 1 AS INTEGER) AS msg_idx, (msg ->> 0) AS kind,
       make_timestamptz(1000 * CAST(CASE kind WHEN 'o' THEN msg ->> 4 WHEN 'i' THEN msg ->> 2 END AS BIGINT)) AS sent_at
FROM (
    SELECT * EXCLUDE (messages), unnest(messages) AS msg, generate_subscripts(messages, 1) AS place
    FROM ${judged_frames}
)
